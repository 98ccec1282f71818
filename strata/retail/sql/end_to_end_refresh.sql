-- uses: bronze_products, bronze_orders, bronze_order_items, bronze_inventory, bronze_clickstream, bronze_customers, transformation_run
SELECT 'bronze_products' AS table_name, count(*) AS row_count FROM bronze_products
UNION ALL SELECT 'bronze_orders', count(*) FROM bronze_orders
UNION ALL SELECT 'bronze_order_items', count(*) FROM bronze_order_items
UNION ALL SELECT 'bronze_inventory', count(*) FROM bronze_inventory
UNION ALL SELECT 'bronze_clickstream', count(*) FROM bronze_clickstream
UNION ALL SELECT 'bronze_customers', count(*) FROM bronze_customers
UNION ALL SELECT table_name, row_count FROM transformation_run
