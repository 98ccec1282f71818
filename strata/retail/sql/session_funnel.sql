-- uses: silver_clickstream
WITH e AS (
  SELECT * FROM silver_clickstream WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
), s AS (
  SELECT DISTINCT session_id, device_type FROM e
), v AS (
  SELECT session_id, device_type, min(event_timestamp) AS t FROM e WHERE event_type = 'product_view' GROUP BY ALL
), c AS (
  SELECT e.session_id, e.device_type, min(e.event_timestamp) AS t
  FROM e JOIN v ON v.session_id = e.session_id AND v.device_type IS NOT DISTINCT FROM e.device_type
  WHERE e.event_type = 'add_to_cart' AND e.event_timestamp >= v.t
  GROUP BY ALL
), p AS (
  SELECT DISTINCT e.session_id, e.device_type
  FROM e JOIN c ON c.session_id = e.session_id AND c.device_type IS NOT DISTINCT FROM e.device_type
  WHERE e.event_type = 'purchase' AND e.event_timestamp >= c.t
)
SELECT s.device_type, count(*) AS sessions, count(v.session_id) AS viewed, count(c.session_id) AS added_to_cart,
       count(p.session_id) AS purchased
FROM s
LEFT JOIN v ON v.session_id = s.session_id AND v.device_type IS NOT DISTINCT FROM s.device_type
LEFT JOIN c ON c.session_id = s.session_id AND c.device_type IS NOT DISTINCT FROM s.device_type
LEFT JOIN p ON p.session_id = s.session_id AND p.device_type IS NOT DISTINCT FROM s.device_type
GROUP BY ALL
