SELECT load_id, event_type, count(*) AS events FROM event_loads GROUP BY ALL
