-- uses: silver_clickstream
SELECT event_id, session_id, customer_id, event_type, event_timestamp, product_id, order_id,
       device_type, referrer
FROM silver_clickstream
