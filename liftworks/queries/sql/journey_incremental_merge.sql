WITH updated AS (${parts/log_after_loads})
SELECT * FROM (WITH raw_events AS (FROM updated) SELECT * FROM (${user_journey}))
