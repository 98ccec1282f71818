-- uses: silver_products, current_stock
SELECT p.product_id, CAST(coalesce(s.current_stock, 0) AS BIGINT) AS current_stock,
       coalesce(s.current_stock, 0) < 25 AS stockout_risk
FROM silver_products p
LEFT JOIN current_stock s ON s.product_id = p.product_id
