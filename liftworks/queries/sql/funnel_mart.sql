WITH reached AS (
    SELECT step, step_order, count(DISTINCT user_id) AS users_reached
    FROM (${parts/steps}) LEFT JOIN raw_events ON event_type = step GROUP BY ALL
), based AS (
    SELECT *, first(users_reached) OVER (ORDER BY step_order) AS total_users,
           lag(users_reached) OVER (ORDER BY step_order) AS prev_step_users
    FROM reached
)
SELECT step, step_order, users_reached, total_users,
       ((20000 * users_reached + total_users) // nullif(2 * total_users, 0)) / 100
           AS conversion_rate_pct,
       prev_step_users,
       ((20000 * users_reached + prev_step_users) // nullif(2 * prev_step_users, 0)) / 100
           AS step_conversion_rate_pct
FROM based ORDER BY step_order
