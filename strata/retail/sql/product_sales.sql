-- uses: silver_order_items
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_sold,
       sum(quantity * unit_price) AS revenue_usd
FROM silver_order_items
GROUP BY product_id
