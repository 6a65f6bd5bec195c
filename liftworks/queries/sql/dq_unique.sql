SELECT event_id, count(*) AS occurrences FROM event_loads GROUP BY event_id HAVING count(event_id) > 1
