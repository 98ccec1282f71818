-- uses: flagged_clickstream, parsed_times
SELECT e.event_id, e.session_id, e.customer_id, e.event_type, p.ts AS event_timestamp,
       e.product_id, e.page_url, e.referrer, e.device_type, e.order_id
FROM flagged_clickstream e
LEFT JOIN parsed_times p ON p.t = e.event_timestamp
WHERE NOT e.is_quarantined
