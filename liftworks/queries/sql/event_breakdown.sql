SELECT event_type, count(*) AS events FROM raw_events GROUP BY ALL ORDER BY event_type
