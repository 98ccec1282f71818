SELECT op, ts_ms, "before", "after",
       file_name AS _source_file, landed_at AS _landed_at, now() AS _ingested_at
FROM customer_changes
