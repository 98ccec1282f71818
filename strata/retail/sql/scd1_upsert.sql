-- uses: orders_change_feed
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY order_id
           ORDER BY "timestamp" DESC, _landed_at DESC, _source_file DESC, customer_id DESC NULLS LAST,
                    sales_channel DESC NULLS LAST, currency DESC NULLS LAST) AS k
  FROM orders_change_feed
  WHERE order_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT order_id, customer_id, "timestamp", sales_channel, currency FROM ranked WHERE k = 1
