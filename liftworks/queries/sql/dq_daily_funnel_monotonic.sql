WITH days AS (
    SELECT event_date, [count(DISTINCT user_id) FILTER (event_type = 'page_view'),
                        count(DISTINCT user_id) FILTER (event_type = 'signup'),
                        count(DISTINCT user_id) FILTER (event_type = 'purchase')] AS counts
    FROM (${parts/events}) GROUP BY event_date
)
SELECT event_date, step, step_order::INTEGER AS step_order, counts[step_order] AS users_reached,
       counts[step_order - 1] AS prev_users,
       coalesce(users_reached > prev_users, false) AS is_violation
FROM (SELECT *, generate_subscripts(counts, 1) AS step_order FROM days)
JOIN (${parts/steps}) USING (step_order)
