SELECT 'stg_events' AS model, 'view' AS kind, count(*) AS row_count,
       count(purchase_amount) AS control_total
FROM (${stg_events})
UNION ALL
SELECT 'fct_user_journey', 'table', count(DISTINCT user_id), count(*) FROM raw_events
UNION ALL
SELECT 'fct_funnel', 'table', count(*), sum(users_reached)::BIGINT FROM (${funnel_mart})
UNION ALL
SELECT 'fct_experiment_results', 'table', count(*), coalesce(sum(conversions), 0)::BIGINT
FROM (${experiment_results})
