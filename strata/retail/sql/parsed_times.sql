-- Every distinct time text of the feeds, parsed as UTC unless it carries 'Z' or an offset.
SELECT t,
       CASE WHEN r.y <> '' AND coalesce(nullif(r.s, ''), '00') < '60' THEN
         (try_strptime(r.y || '-' || r.mo || '-' || r.d || ' '
                       || coalesce(nullif(r.h, ''), '00') || ':'
                       || coalesce(nullif(r.mi, ''), '00') || ':'
                       || coalesce(nullif(r.s, ''), '00'), '%Y-%m-%d %H:%M:%S')
          + to_microseconds(CAST(rpad(left(r.f, 6), 6, '0') AS BIGINT))
          - to_minutes(CASE WHEN r.z IN ('', 'Z') THEN 0
                            ELSE (CASE WHEN left(r.z, 1) = '-' THEN -1 ELSE 1 END)
                                 * (CAST(substr(replace(r.z, ':', ''), 2, 2) AS BIGINT) * 60
                                    + CAST(substr(replace(r.z, ':', ''), 4, 2) AS BIGINT)) END)
         ) AT TIME ZONE 'UTC'
       END AS ts
FROM (
  SELECT t, regexp_extract(t,
           '^\s*(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?\s*(Z|[+-]\d{2}:?\d{2})?\s*$',
           ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS r
  FROM (
    SELECT "timestamp" AS t FROM order_headers
    UNION SELECT event_timestamp FROM web_events
    UNION SELECT "after".registration_date FROM customer_changes
    UNION SELECT "after".updated_at FROM customer_changes
  ) texts
  WHERE t IS NOT NULL
) m
