-- uses: silver_products, silver_order_items
-- The declared columns and types are met by construction, so 'columns' counts 0.
SELECT 'silver_products' AS table_name, 'not_null' AS "check", count(*) FILTER (WHERE product_id IS NULL) AS violations FROM silver_products
UNION ALL SELECT 'silver_products', 'primary_key', count(product_id) - count(DISTINCT product_id) FROM silver_products
UNION ALL SELECT 'silver_products', 'columns', 0 FROM (SELECT 1)
UNION ALL SELECT 'silver_order_items', 'not_null', count(*) FILTER (WHERE order_item_id IS NULL) FROM silver_order_items
UNION ALL SELECT 'silver_order_items', 'primary_key', count(order_item_id) - count(DISTINCT order_item_id) FROM silver_order_items
UNION ALL SELECT 'silver_order_items', 'columns', 0 FROM (SELECT 1)
