SELECT op, ts_ms, "before", "after", file_name AS _source_file FROM customer_changes
