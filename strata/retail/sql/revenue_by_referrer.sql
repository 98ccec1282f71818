-- uses: orders_enriched, silver_clickstream
WITH e AS (
  SELECT * FROM silver_clickstream WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
), placed AS (
  SELECT order_id, session_id FROM e WHERE event_type = 'purchase' AND order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_timestamp, session_id) = 1
), brought AS (
  SELECT session_id, referrer FROM e WHERE referrer IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp, referrer) = 1
)
SELECT b.referrer, count(DISTINCT o.order_id) AS orders, sum(o.total_zar) AS revenue_zar
FROM orders_enriched o LEFT JOIN placed p USING (order_id) LEFT JOIN brought b USING (session_id)
GROUP BY ALL
