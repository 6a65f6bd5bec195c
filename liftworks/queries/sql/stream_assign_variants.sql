WITH user_profiles AS (SELECT DISTINCT user_id FROM raw_events WHERE event_type = 'page_view')
SELECT experiment_id, user_id, variant FROM (${assign_variants})
