-- uses: flagged_orders, parsed_times
SELECT o.order_id, o.customer_id, p.ts AS "timestamp", o.sales_channel, o.currency,
       o._source_file, o._landed_at, o._ingested_at, o.is_quarantined
FROM flagged_orders o
LEFT JOIN parsed_times p ON p.t = o."timestamp"
WHERE NOT o.is_quarantined
