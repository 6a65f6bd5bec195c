WITH judged AS (
    SELECT experiment_id, variant, coalesce(d.target_metric, 'purchase') AS target_metric,
           EXISTS (FROM raw_events r
                   WHERE r.user_id = e.user_id AND r.event_ts >= e.assigned_at
                     AND r.event_type = coalesce(d.target_metric, 'purchase')) AS is_converted
    FROM (${parts/enrolments}) e JOIN experiment_defs d USING (experiment_id)
), pairs AS (SELECT experiment_id, target_metric, ${parts/arm_columns} FROM judged GROUP BY ALL)
SELECT experiment_id, target_metric, ${parts/decision_columns} FROM (${parts/standard_test})
