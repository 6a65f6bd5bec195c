SELECT event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users
FROM raw_events GROUP BY ALL ORDER BY event_count DESC, event_type
