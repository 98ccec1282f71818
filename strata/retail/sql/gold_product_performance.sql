-- uses: silver_products, product_sales, current_stock
SELECT p.product_id, p.sku, p.name, p.category,
       CAST(coalesce(a.units_sold, 0) AS BIGINT) AS units_sold,
       coalesce(a.revenue_usd, 0.0)::DOUBLE AS revenue_usd,
       CAST(coalesce(s.current_stock, 0) AS BIGINT) AS current_stock,
       coalesce(s.current_stock, 0) < 25 AS stockout_risk
FROM silver_products p
LEFT JOIN product_sales a ON a.product_id = p.product_id
LEFT JOIN current_stock s ON s.product_id = p.product_id
