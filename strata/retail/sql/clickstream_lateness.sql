-- uses: flagged_clickstream, parsed_times
SELECT CAST(p.ts AT TIME ZONE 'UTC' AS DATE) AS event_date,
       count(*) AS events,
       count(*) FILTER (WHERE epoch_us(e._landed_at) - epoch_us(p.ts) > 86400000000) AS late_events,
       max(CAST(floor((epoch_us(e._landed_at) - epoch_us(p.ts)) / 60000000.0) AS BIGINT)) AS max_lag_minutes
FROM flagged_clickstream e
LEFT JOIN parsed_times p ON p.t = e.event_timestamp
WHERE NOT e.is_quarantined
GROUP BY 1
