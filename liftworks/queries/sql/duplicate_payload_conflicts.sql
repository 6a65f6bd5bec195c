WITH kept AS (
    SELECT event_id, NULL::BIGINT AS arrival_no, user_id, event_type, event_ts, properties
    FROM raw_events
    UNION ALL
    SELECT * FROM (${stream_dedup}) ANTI JOIN raw_events USING (event_id)
)
SELECT l.arrival_no, event_id, k.arrival_no AS kept_arrival_no,
       concat_ws(',', if(l.user_id != k.user_id, 'user_id', NULL),
                 if(l.event_type != k.event_type, 'event_type', NULL),
                 if(l.event_ts != k.event_ts, 'event_ts', NULL),
                 if(coalesce(l.properties, '{}') != coalesce(k.properties, '{}'), 'properties', NULL)
       ) AS differing
FROM event_loads l JOIN kept k USING (event_id)
WHERE l.user_id IS NOT NULL AND l.event_type IS NOT NULL AND l.event_ts IS NOT NULL
  AND differing != ''
