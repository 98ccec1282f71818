-- uses: flagged_products, flagged_orders, flagged_order_items, flagged_inventory, flagged_clickstream, flagged_customers
SELECT 'bronze_products' AS dataset, count(*) AS input_rows, count(*) FILTER (WHERE NOT is_quarantined) AS valid_rows, count(*) FILTER (WHERE is_quarantined) AS quarantined_rows FROM flagged_products
UNION ALL SELECT 'bronze_orders', count(*), count(*) FILTER (WHERE NOT is_quarantined), count(*) FILTER (WHERE is_quarantined) FROM flagged_orders
UNION ALL SELECT 'bronze_order_items', count(*), count(*) FILTER (WHERE NOT is_quarantined), count(*) FILTER (WHERE is_quarantined) FROM flagged_order_items
UNION ALL SELECT 'bronze_inventory', count(*), count(*) FILTER (WHERE NOT is_quarantined), count(*) FILTER (WHERE is_quarantined) FROM flagged_inventory
UNION ALL SELECT 'bronze_clickstream', count(*), count(*) FILTER (WHERE NOT is_quarantined), count(*) FILTER (WHERE is_quarantined) FROM flagged_clickstream
UNION ALL SELECT 'bronze_customers', count(*), count(*) FILTER (WHERE NOT is_quarantined), count(*) FILTER (WHERE is_quarantined) FROM flagged_customers
