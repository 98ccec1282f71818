-- uses: silver_customers, silver_orders, silver_products, silver_order_items_all, silver_order_items, silver_order_items_quarantined, silver_clickstream, silver_inventory, gold_customer_360, gold_product_performance, gold_web_conversions
SELECT 'silver_customers' AS table_name, count(*) AS row_count FROM silver_customers
UNION ALL SELECT 'silver_orders', count(*) FROM silver_orders
UNION ALL SELECT 'silver_products', count(*) FROM silver_products
UNION ALL SELECT 'silver_order_items_all', count(*) FROM silver_order_items_all
UNION ALL SELECT 'silver_order_items', count(*) FROM silver_order_items
UNION ALL SELECT 'silver_order_items_quarantined', count(*) FROM silver_order_items_quarantined
UNION ALL SELECT 'silver_clickstream', count(*) FROM silver_clickstream
UNION ALL SELECT 'silver_inventory', count(*) FROM silver_inventory
UNION ALL SELECT 'gold_customer_360', count(*) FROM gold_customer_360
UNION ALL SELECT 'gold_product_performance', count(*) FROM gold_product_performance
UNION ALL SELECT 'gold_web_conversions', count(*) FROM gold_web_conversions
