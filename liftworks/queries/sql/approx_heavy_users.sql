SELECT user_id, count(*) AS approx_events FROM raw_events
GROUP BY user_id HAVING 500 * count(*) >= (SELECT count(*) FROM raw_events)
