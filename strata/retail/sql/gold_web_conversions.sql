-- uses: silver_clickstream
-- Percentage rounded half away from zero in exact integer arithmetic.
SELECT device_type, total_click_events, successful_purchases,
       CASE WHEN total_click_events > 0
            THEN ((successful_purchases * 20000 + total_click_events) // (2 * total_click_events)) / 100.0
       END::DOUBLE AS conversion_rate_percentage
FROM (
  SELECT device_type, count(event_id) AS total_click_events,
         count(*) FILTER (WHERE event_type = 'purchase') AS successful_purchases
  FROM silver_clickstream
  GROUP BY device_type
) g
