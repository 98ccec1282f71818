-- uses: silver_customers
WITH known AS (
  SELECT customer_id, loyalty_tier AS to_tier, __START_AT AS start_ts_ms,
         lag(loyalty_tier) OVER (PARTITION BY customer_id ORDER BY __START_AT) AS from_tier
  FROM silver_customers
  WHERE loyalty_tier IS NOT NULL
)
SELECT customer_id, from_tier, to_tier, start_ts_ms,
       lead(start_ts_ms) OVER (PARTITION BY customer_id ORDER BY start_ts_ms) AS end_ts_ms
FROM known
WHERE from_tier <> to_tier
