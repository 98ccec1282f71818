-- uses: bronze_products, bronze_orders, bronze_order_items, bronze_inventory, bronze_clickstream, bronze_customers
-- passed / failed / unknown: the rule's predicate is TRUE / FALSE / NULL.
SELECT 'bronze_products' AS dataset, 'valid_product_id' AS rule, count(*) FILTER (WHERE product_id IS NOT NULL) AS passed, count(*) FILTER (WHERE product_id IS NULL) AS failed, 0::BIGINT AS unknown FROM bronze_products
UNION ALL SELECT 'bronze_products', 'valid_sku', count(*) FILTER (WHERE sku IS NOT NULL), count(*) FILTER (WHERE sku IS NULL), 0 FROM bronze_products
UNION ALL SELECT 'bronze_orders', 'valid_order_id', count(*) FILTER (WHERE order_id IS NOT NULL), count(*) FILTER (WHERE order_id IS NULL), 0 FROM bronze_orders
UNION ALL SELECT 'bronze_orders', 'valid_customer_ref', count(*) FILTER (WHERE customer_id IS NOT NULL), count(*) FILTER (WHERE customer_id IS NULL), 0 FROM bronze_orders
UNION ALL SELECT 'bronze_order_items', 'valid_order_item_id', count(*) FILTER (WHERE order_item_id IS NOT NULL), count(*) FILTER (WHERE order_item_id IS NULL), 0 FROM bronze_order_items
UNION ALL SELECT 'bronze_order_items', 'valid_order_ref', count(*) FILTER (WHERE order_id IS NOT NULL), count(*) FILTER (WHERE order_id IS NULL), 0 FROM bronze_order_items
UNION ALL SELECT 'bronze_order_items', 'valid_product_ref', count(*) FILTER (WHERE product_id IS NOT NULL), count(*) FILTER (WHERE product_id IS NULL), 0 FROM bronze_order_items
UNION ALL SELECT 'bronze_order_items', 'valid_quantity', count(*) FILTER (WHERE quantity IS NULL OR quantity > 0), count(*) FILTER (WHERE quantity <= 0), 0 FROM bronze_order_items
UNION ALL SELECT 'bronze_inventory', 'valid_snapshot_id', count(*) FILTER (WHERE snapshot_id IS NOT NULL), count(*) FILTER (WHERE snapshot_id IS NULL), 0 FROM bronze_inventory
UNION ALL SELECT 'bronze_inventory', 'valid_product_ref', count(*) FILTER (WHERE product_id IS NOT NULL), count(*) FILTER (WHERE product_id IS NULL), 0 FROM bronze_inventory
UNION ALL SELECT 'bronze_inventory', 'valid_quantity_on_hand', count(*) FILTER (WHERE quantity_on_hand IS NULL OR quantity_on_hand >= 0), count(*) FILTER (WHERE quantity_on_hand < 0), 0 FROM bronze_inventory
UNION ALL SELECT 'bronze_clickstream', 'valid_event_id', count(*) FILTER (WHERE event_id IS NOT NULL), count(*) FILTER (WHERE event_id IS NULL), 0 FROM bronze_clickstream
UNION ALL SELECT 'bronze_clickstream', 'valid_event_type', count(*) FILTER (WHERE event_type IS NOT NULL), count(*) FILTER (WHERE event_type IS NULL), 0 FROM bronze_clickstream
UNION ALL SELECT 'bronze_clickstream', 'valid_event_timestamp', count(*) FILTER (WHERE event_timestamp IS NOT NULL), count(*) FILTER (WHERE event_timestamp IS NULL), 0 FROM bronze_clickstream
UNION ALL SELECT 'bronze_customers', 'valid_customer_id', count(*) FILTER (WHERE "after".customer_id IS NOT NULL), count(*) FILTER (WHERE "after".customer_id IS NULL), 0 FROM bronze_customers
UNION ALL SELECT 'bronze_customers', 'valid_email', count(*) FILTER (WHERE "after".email IS NOT NULL), count(*) FILTER (WHERE "after".email IS NULL), 0 FROM bronze_customers
UNION ALL SELECT 'bronze_customers', 'valid_loyalty_tier', count(*) FILTER (WHERE "after".loyalty_tier IS NULL OR "after".loyalty_tier IN ('bronze', 'silver', 'gold')), count(*) FILTER (WHERE "after".loyalty_tier NOT IN ('bronze', 'silver', 'gold')), 0 FROM bronze_customers
