-- uses: flagged_customers, parsed_times
SELECT c."after".customer_id AS customer_id, c."after".email AS email,
       c."after".first_name AS first_name, c."after".last_name AS last_name,
       r.ts AS registration_date, c."after".loyalty_tier AS loyalty_tier,
       c."after".country AS country, c."after".is_active AS is_active, u.ts AS updated_at,
       c.op, c.ts_ms, c._source_file, c._landed_at
FROM flagged_customers c
LEFT JOIN parsed_times r ON r.t = c."after".registration_date
LEFT JOIN parsed_times u ON u.t = c."after".updated_at
WHERE NOT c.is_quarantined AND c."after" IS NOT NULL
