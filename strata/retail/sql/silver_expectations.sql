-- uses: customers_change_feed, flagged_products, silver_clickstream, silver_inventory, orders_change_feed, silver_order_items_all
SELECT 'silver_customers' AS dataset, 'valid_loyalty_tier' AS rule,
       count(*) FILTER (WHERE loyalty_tier IN ('bronze', 'silver', 'gold')) AS passed,
       count(*) FILTER (WHERE loyalty_tier NOT IN ('bronze', 'silver', 'gold')) AS failed,
       count(*) FILTER (WHERE loyalty_tier IS NULL) AS unknown
FROM customers_change_feed
UNION ALL SELECT 'silver_customers', 'registration_not_future',
       count(*) FILTER (WHERE registration_date <= TIMESTAMPTZ '2026-11-01 00:00:00+00'),
       count(*) FILTER (WHERE registration_date > TIMESTAMPTZ '2026-11-01 00:00:00+00'),
       count(*) FILTER (WHERE registration_date IS NULL)
FROM customers_change_feed
UNION ALL SELECT 'silver_products', 'retail_above_cost',
       count(*) FILTER (WHERE price_usd > weight_kg), count(*) FILTER (WHERE price_usd <= weight_kg),
       count(*) FILTER (WHERE price_usd IS NULL OR weight_kg IS NULL)
FROM flagged_products WHERE NOT is_quarantined
UNION ALL SELECT 'silver_clickstream', 'purchase_has_order',
       count(*) FILTER (WHERE NOT (event_type = 'purchase' AND order_id IS NULL)),
       count(*) FILTER (WHERE event_type = 'purchase' AND order_id IS NULL),
       count(*) FILTER (WHERE (NOT (event_type = 'purchase' AND order_id IS NULL)) IS NULL)
FROM silver_clickstream
UNION ALL SELECT 'silver_clickstream', 'product_event_has_product',
       count(*) FILTER (WHERE NOT (event_type IN ('product_view', 'add_to_cart') AND product_id IS NULL)),
       count(*) FILTER (WHERE event_type IN ('product_view', 'add_to_cart') AND product_id IS NULL),
       count(*) FILTER (WHERE (NOT (event_type IN ('product_view', 'add_to_cart') AND product_id IS NULL)) IS NULL)
FROM silver_clickstream
UNION ALL SELECT 'silver_inventory', 'available_matches',
       count(*) FILTER (WHERE quantity_available = quantity_on_hand - quantity_reserved),
       count(*) FILTER (WHERE quantity_available <> quantity_on_hand - quantity_reserved),
       count(*) FILTER (WHERE (quantity_available = quantity_on_hand - quantity_reserved) IS NULL)
FROM silver_inventory
UNION ALL SELECT 'silver_inventory', 'reserved_not_exceeding',
       count(*) FILTER (WHERE quantity_reserved <= quantity_on_hand),
       count(*) FILTER (WHERE quantity_reserved > quantity_on_hand),
       count(*) FILTER (WHERE quantity_reserved IS NULL OR quantity_on_hand IS NULL)
FROM silver_inventory
UNION ALL SELECT 'silver_orders', 'valid_order',
       count(*) FILTER (WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
       count(*) FILTER (WHERE NOT (order_id IS NOT NULL AND customer_id IS NOT NULL)), 0
FROM orders_change_feed
UNION ALL SELECT 'silver_order_items_all', 'line_total_matches',
       count(*) FILTER (WHERE quantity * unit_price IS NOT NULL),
       count(*) FILTER (WHERE quantity * unit_price IS NULL), 0
FROM silver_order_items_all
