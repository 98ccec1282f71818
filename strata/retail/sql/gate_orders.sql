-- uses: flagged_orders
SELECT * EXCLUDE (_ingested_at) FROM flagged_orders
