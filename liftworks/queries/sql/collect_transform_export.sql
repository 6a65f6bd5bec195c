WITH endpoints AS (VALUES ('/ingest'), ('/ingest/single')),
updated AS (
    SELECT event_id, user_id, event_type, event_ts, properties FROM raw_events
    UNION ALL
    SELECT sent_event_id, user_id, event_type, event_ts, properties FROM (${parts/collected_events})
)
SELECT * FROM (
    WITH raw_events AS (FROM updated)
    SELECT arms.*, decision
    FROM (${experiment_results}) arms LEFT JOIN (${experiment_analysis}) tested
         ON arms.experiment_id IS NOT DISTINCT FROM tested.experiment_id
)
