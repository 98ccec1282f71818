SELECT 'bronze_products' AS dataset, count(*) FILTER (WHERE landed_at < TIMESTAMPTZ '2026-09-15 00:00:00+00') AS first_run_rows, count(*) FILTER (WHERE landed_at >= TIMESTAMPTZ '2026-09-15 00:00:00+00') AS second_run_rows FROM products
UNION ALL SELECT 'bronze_orders', count(*) FILTER (WHERE landed_at < TIMESTAMPTZ '2026-09-15 00:00:00+00'), count(*) FILTER (WHERE landed_at >= TIMESTAMPTZ '2026-09-15 00:00:00+00') FROM order_headers
UNION ALL SELECT 'bronze_order_items', count(*) FILTER (WHERE landed_at < TIMESTAMPTZ '2026-09-15 00:00:00+00'), count(*) FILTER (WHERE landed_at >= TIMESTAMPTZ '2026-09-15 00:00:00+00') FROM order_lines
UNION ALL SELECT 'bronze_inventory', count(*) FILTER (WHERE landed_at < TIMESTAMPTZ '2026-09-15 00:00:00+00'), count(*) FILTER (WHERE landed_at >= TIMESTAMPTZ '2026-09-15 00:00:00+00') FROM stock_snapshots
UNION ALL SELECT 'bronze_clickstream', count(*) FILTER (WHERE landed_at < TIMESTAMPTZ '2026-09-15 00:00:00+00'), count(*) FILTER (WHERE landed_at >= TIMESTAMPTZ '2026-09-15 00:00:00+00') FROM web_events
UNION ALL SELECT 'bronze_customers', count(*) FILTER (WHERE landed_at < TIMESTAMPTZ '2026-09-15 00:00:00+00'), count(*) FILTER (WHERE landed_at >= TIMESTAMPTZ '2026-09-15 00:00:00+00') FROM customer_changes
