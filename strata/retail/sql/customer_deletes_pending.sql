-- uses: silver_customers
SELECT d.customer_id, d.last_delete_ms, c.__START_AT AS current_version_start_ms
FROM (
  SELECT "before".customer_id AS customer_id, max(ts_ms) AS last_delete_ms
  FROM customer_changes
  WHERE op = 'd' AND "before".customer_id IS NOT NULL AND ts_ms IS NOT NULL
  GROUP BY 1
) d
JOIN (SELECT * FROM silver_customers WHERE __END_AT IS NULL) c ON c.customer_id = d.customer_id
WHERE d.last_delete_ms > c.__START_AT
