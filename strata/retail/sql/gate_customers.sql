-- uses: flagged_customers
SELECT * EXCLUDE (_ingested_at) FROM flagged_customers
