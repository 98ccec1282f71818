SELECT order_id, customer_id, "timestamp", sales_channel, currency,
       file_name AS _source_file, landed_at AS _landed_at, now() AS _ingested_at
FROM order_headers
