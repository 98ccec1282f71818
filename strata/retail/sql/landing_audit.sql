SELECT 'products' AS source, 'csv' AS format, count(*) AS row_count FROM products
UNION ALL SELECT 'orders', 'csv', count(*) FROM order_headers
UNION ALL SELECT 'inventory', 'csv', count(*) FROM stock_snapshots
UNION ALL SELECT 'order_items', 'csv', count(*) FROM order_lines
UNION ALL SELECT 'clickstream', 'json', count(*) FROM web_events
UNION ALL SELECT 'customers_cdc', 'json', count(*) FROM customer_changes
