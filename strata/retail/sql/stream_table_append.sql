-- uses: flagged_clickstream
SELECT event_id, event_type, event_timestamp, device_type, _source_file, is_quarantined
FROM flagged_clickstream
