WITH updated AS (${parts/log_after_loads})
SELECT experiment_id, ${parts/decision_columns}
FROM (WITH raw_events AS (FROM updated) SELECT * FROM (${experiment_analysis}))
