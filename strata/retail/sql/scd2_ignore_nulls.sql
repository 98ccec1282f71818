-- uses: orders_change_feed
WITH ordered AS (
  SELECT *, row_number() OVER (
           PARTITION BY order_id
           ORDER BY "timestamp", _landed_at, _source_file, customer_id NULLS FIRST,
                    sales_channel NULLS FIRST, currency NULLS FIRST) AS rn
  FROM orders_change_feed
  WHERE order_id IS NOT NULL AND "timestamp" IS NOT NULL
), filled AS (
  SELECT order_id, "timestamp", rn,
         last_value(customer_id IGNORE NULLS) OVER w AS customer_id,
         last_value(sales_channel IGNORE NULLS) OVER w AS sales_channel,
         last_value(currency IGNORE NULLS) OVER w AS currency
  FROM ordered
  WINDOW w AS (PARTITION BY order_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), versions AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, "timestamp" ORDER BY rn DESC) AS k FROM filled
)
SELECT order_id, customer_id, "timestamp", sales_channel, currency, "timestamp" AS __START_AT,
       lead("timestamp") OVER (PARTITION BY order_id ORDER BY "timestamp") AS __END_AT
FROM versions WHERE k = 1
