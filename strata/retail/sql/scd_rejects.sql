-- uses: customers_change_feed, orders_change_feed, flagged_order_items
SELECT 'silver_customers' AS dataset, customer_id AS record_key, _source_file
FROM customers_change_feed WHERE customer_id IS NULL OR ts_ms IS NULL
UNION ALL
SELECT 'silver_orders', order_id, _source_file
FROM orders_change_feed WHERE order_id IS NULL OR "timestamp" IS NULL
UNION ALL
SELECT 'silver_order_items_all', order_item_id, _source_file
FROM flagged_order_items WHERE NOT is_quarantined AND (order_item_id IS NULL OR sku IS NULL)
