-- uses: flagged_clickstream
SELECT * EXCLUDE (_ingested_at) FROM flagged_clickstream
