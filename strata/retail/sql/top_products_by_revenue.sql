-- uses: gold_product_performance
SELECT CAST(row_number() OVER (ORDER BY revenue_usd DESC, product_id) AS INTEGER) AS rank,
       product_id, sku, name, revenue_usd, units_sold
FROM gold_product_performance
ORDER BY revenue_usd DESC, product_id
LIMIT 10
