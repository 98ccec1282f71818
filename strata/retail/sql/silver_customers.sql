-- uses: customers_change_feed
-- Walk each customer's changes in order; a NULL field keeps the previous value.
WITH ordered AS (
  SELECT *, row_number() OVER (
           PARTITION BY customer_id
           ORDER BY ts_ms, _landed_at, _source_file, email NULLS FIRST, first_name NULLS FIRST,
                    last_name NULLS FIRST, registration_date NULLS FIRST, loyalty_tier NULLS FIRST,
                    country NULLS FIRST, is_active NULLS FIRST, updated_at NULLS FIRST) AS rn
  FROM customers_change_feed
  WHERE customer_id IS NOT NULL AND ts_ms IS NOT NULL
), filled AS (
  SELECT customer_id, ts_ms, rn,
         last_value(email IGNORE NULLS) OVER w AS email,
         last_value(first_name IGNORE NULLS) OVER w AS first_name,
         last_value(last_name IGNORE NULLS) OVER w AS last_name,
         last_value(registration_date IGNORE NULLS) OVER w AS registration_date,
         last_value(loyalty_tier IGNORE NULLS) OVER w AS loyalty_tier,
         last_value(country IGNORE NULLS) OVER w AS country,
         last_value(is_active IGNORE NULLS) OVER w AS is_active,
         last_value(updated_at IGNORE NULLS) OVER w AS updated_at
  FROM ordered
  WINDOW w AS (PARTITION BY customer_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), versions AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, ts_ms ORDER BY rn DESC) AS k FROM filled
)
SELECT customer_id, email, first_name, last_name, registration_date, loyalty_tier, country,
       is_active, updated_at, ts_ms, ts_ms AS __START_AT,
       lead(ts_ms) OVER (PARTITION BY customer_id ORDER BY ts_ms) AS __END_AT
FROM versions WHERE k = 1
