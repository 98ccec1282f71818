-- uses: bronze_clickstream
SELECT *,
       NOT (coalesce(event_id IS NOT NULL, false)
            AND coalesce(event_type IS NOT NULL, false)
            AND coalesce(event_timestamp IS NOT NULL, false)) AS is_quarantined
FROM bronze_clickstream
