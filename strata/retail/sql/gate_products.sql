-- uses: flagged_products
SELECT * EXCLUDE (_ingested_at) FROM flagged_products
