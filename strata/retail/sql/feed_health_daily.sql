-- uses: flagged_products, flagged_orders, flagged_order_items, flagged_inventory, flagged_clickstream, flagged_customers
WITH landed AS (
  SELECT 'bronze_products' AS dataset, _landed_at, _source_file, is_quarantined,
         row_number() OVER (PARTITION BY product_id, sku, name, category, weight_kg, price_usd ORDER BY _landed_at) > 1 AS repeated
  FROM flagged_products
  UNION ALL
  SELECT 'bronze_orders' AS dataset, _landed_at, _source_file, is_quarantined,
         row_number() OVER (PARTITION BY order_id, customer_id, "timestamp", sales_channel, currency ORDER BY _landed_at) > 1 AS repeated
  FROM flagged_orders
  UNION ALL
  SELECT 'bronze_order_items' AS dataset, _landed_at, _source_file, is_quarantined,
         row_number() OVER (PARTITION BY order_item_id, order_id, product_id, sku, quantity, unit_price ORDER BY _landed_at) > 1 AS repeated
  FROM flagged_order_items
  UNION ALL
  SELECT 'bronze_inventory' AS dataset, _landed_at, _source_file, is_quarantined,
         row_number() OVER (PARTITION BY snapshot_id, snapshot_date, product_id, sku, warehouse_id, quantity_on_hand, quantity_reserved, quantity_available ORDER BY _landed_at) > 1 AS repeated
  FROM flagged_inventory
  UNION ALL
  SELECT 'bronze_clickstream' AS dataset, _landed_at, _source_file, is_quarantined,
         row_number() OVER (PARTITION BY event_id, session_id, customer_id, event_type, event_timestamp, product_id, page_url, referrer, device_type, order_id ORDER BY _landed_at) > 1 AS repeated
  FROM flagged_clickstream
  UNION ALL
  SELECT 'bronze_customers' AS dataset, _landed_at, _source_file, is_quarantined,
         row_number() OVER (PARTITION BY op, ts_ms, "before", "after" ORDER BY _landed_at) > 1 AS repeated
  FROM flagged_customers
), dated AS (
  SELECT *, CAST(_landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_day FROM landed
), calendar AS (
  SELECT d.dataset, CAST(s.day AS DATE) AS landing_day
  FROM (SELECT unnest(['bronze_products', 'bronze_orders', 'bronze_order_items', 'bronze_inventory', 'bronze_clickstream', 'bronze_customers']) AS dataset) d,
       (SELECT unnest(generate_series(min(landing_day), max(landing_day), INTERVAL 1 DAY)) AS day FROM dated) s
)
SELECT c.dataset, c.landing_day, count(DISTINCT d._source_file) AS files, count(d.dataset) AS input_rows,
       count(*) FILTER (WHERE d.is_quarantined) AS quarantined_rows, count(*) FILTER (WHERE d.repeated) AS repeated_rows
FROM calendar c LEFT JOIN dated d ON d.dataset = c.dataset AND d.landing_day = c.landing_day
GROUP BY ALL
