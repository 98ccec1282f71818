-- uses: flagged_inventory
SELECT * EXCLUDE (_ingested_at) FROM flagged_inventory
