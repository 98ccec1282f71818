SELECT event_id, session_id, customer_id, event_type, event_timestamp, product_id,
       page_url, referrer, device_type, order_id,
       file_name AS _source_file, landed_at AS _landed_at, now() AS _ingested_at
FROM web_events
