-- uses: bronze_products, bronze_orders, bronze_order_items, bronze_inventory, bronze_clickstream, bronze_customers
SELECT 'bronze_products' AS dataset, 'valid_product_id' AS rule, product_id AS record_key, _source_file
  FROM bronze_products WHERE product_id IS NULL
UNION ALL SELECT 'bronze_products', 'valid_sku', product_id, _source_file
  FROM bronze_products WHERE sku IS NULL
UNION ALL SELECT 'bronze_orders', 'valid_order_id', order_id, _source_file
  FROM bronze_orders WHERE order_id IS NULL
UNION ALL SELECT 'bronze_orders', 'valid_customer_ref', order_id, _source_file
  FROM bronze_orders WHERE customer_id IS NULL
UNION ALL SELECT 'bronze_order_items', 'valid_order_item_id', order_item_id, _source_file
  FROM bronze_order_items WHERE order_item_id IS NULL
UNION ALL SELECT 'bronze_order_items', 'valid_order_ref', order_item_id, _source_file
  FROM bronze_order_items WHERE order_id IS NULL
UNION ALL SELECT 'bronze_order_items', 'valid_product_ref', order_item_id, _source_file
  FROM bronze_order_items WHERE product_id IS NULL
UNION ALL SELECT 'bronze_order_items', 'valid_quantity', order_item_id, _source_file
  FROM bronze_order_items WHERE quantity <= 0
UNION ALL SELECT 'bronze_inventory', 'valid_snapshot_id', snapshot_id, _source_file
  FROM bronze_inventory WHERE snapshot_id IS NULL
UNION ALL SELECT 'bronze_inventory', 'valid_product_ref', snapshot_id, _source_file
  FROM bronze_inventory WHERE product_id IS NULL
UNION ALL SELECT 'bronze_inventory', 'valid_quantity_on_hand', snapshot_id, _source_file
  FROM bronze_inventory WHERE quantity_on_hand < 0
UNION ALL SELECT 'bronze_clickstream', 'valid_event_id', event_id, _source_file
  FROM bronze_clickstream WHERE event_id IS NULL
UNION ALL SELECT 'bronze_clickstream', 'valid_event_type', event_id, _source_file
  FROM bronze_clickstream WHERE event_type IS NULL
UNION ALL SELECT 'bronze_clickstream', 'valid_event_timestamp', event_id, _source_file
  FROM bronze_clickstream WHERE event_timestamp IS NULL
UNION ALL SELECT 'bronze_customers', 'valid_customer_id', "after".customer_id, _source_file
  FROM bronze_customers WHERE "after".customer_id IS NULL
UNION ALL SELECT 'bronze_customers', 'valid_email', "after".customer_id, _source_file
  FROM bronze_customers WHERE "after".email IS NULL
UNION ALL SELECT 'bronze_customers', 'valid_loyalty_tier', "after".customer_id, _source_file
  FROM bronze_customers
  WHERE "after".loyalty_tier IS NOT NULL AND "after".loyalty_tier NOT IN ('bronze', 'silver', 'gold')
