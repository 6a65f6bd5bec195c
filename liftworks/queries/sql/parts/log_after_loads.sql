-- The event log once the loads are in it.
SELECT event_id, user_id, event_type, event_ts, properties FROM raw_events
UNION ALL
SELECT event_id, user_id, event_type, event_ts, coalesce(properties, '{}')
FROM (${stream_dedup}) ANTI JOIN raw_events USING (event_id)
