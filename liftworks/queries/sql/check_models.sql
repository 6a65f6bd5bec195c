WITH cells AS (
    SELECT 'raw_events' AS model, * FROM (
        SELECT event_id, user_id, event_type, event_ts::VARCHAR AS event_ts FROM raw_events
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_events', * FROM (
        SELECT event_id, user_id, event_type, event_ts::VARCHAR AS event_timestamp FROM raw_events
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fct_user_journey', * FROM (SELECT COLUMNS(*)::VARCHAR FROM (${user_journey}))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fct_funnel', * FROM (SELECT COLUMNS(*)::VARCHAR FROM (${funnel_mart}))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT model, check_name, unnest(names) AS column_name
    FROM (VALUES
        ('raw_events', 'not_null', ['event_id', 'user_id', 'event_type', 'event_ts']),
        ('stg_events', 'not_null', ['event_id', 'user_id', 'event_type', 'event_timestamp']),
        ('fct_user_journey', 'not_null', ['user_id', 'reached_page_view', 'reached_signup',
                                          'reached_purchase', 'is_converted', 'total_events']),
        ('fct_funnel', 'not_null', ['step', 'step_order', 'users_reached', 'conversion_rate_pct']),
        ('raw_events', 'unique', ['event_id']),
        ('stg_events', 'unique', ['event_id']),
        ('fct_user_journey', 'unique', ['user_id']),
        ('fct_funnel', 'unique', ['step_order']),
        ('raw_events', 'accepted_values', ['event_type']),
        ('stg_events', 'accepted_values', ['event_type']),
        ('fct_funnel', 'accepted_values', ['step'])
    ) AS checks (model, check_name, names)
), results AS (
    SELECT model, check_name, column_name,
           coalesce(sum(CASE WHEN cell IS NULL THEN if(check_name = 'not_null', copies, 0)
                             WHEN check_name = 'unique' THEN (copies > 1)::INTEGER
                             WHEN check_name = 'accepted_values'
                                 THEN (cell NOT IN (${parts/event_types}))::INTEGER
                        END), 0)::BIGINT AS failures
    FROM declared
    LEFT JOIN (SELECT *, count(*) AS copies FROM cells GROUP BY ALL) USING (model, column_name)
    GROUP BY model, check_name, column_name
    UNION ALL
    SELECT 'fct_funnel', 'monotonic', 'users_reached', count(*)
    FROM (${funnel_mart}) WHERE users_reached > prev_step_users
)
SELECT *, failures = 0 AS passed FROM results
