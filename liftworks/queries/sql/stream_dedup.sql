SELECT event_id, arrival_no, user_id, event_type, event_ts, properties
FROM event_loads
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND event_ts IS NOT NULL
QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY event_id)
