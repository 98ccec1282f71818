-- uses: flagged_order_items
SELECT * EXCLUDE (_ingested_at) FROM flagged_order_items
