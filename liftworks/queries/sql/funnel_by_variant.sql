WITH arms AS (
    SELECT experiment_id, variant, count(*) AS assigned_users,
           [count(first_page_view_at), count(first_signup_at), count(j.first_purchase_at)] AS counts
    FROM (${parts/enrolments}) JOIN (${user_journey}) j USING (user_id) GROUP BY ALL
)
SELECT experiment_id, variant, step, step_order::INTEGER AS step_order, assigned_users,
       counts[step_order] AS users_reached,
       100 * counts[step_order] / nullif(counts[step_order - 1], 0) AS step_conversion_rate_pct
FROM (SELECT *, generate_subscripts(counts, 1) AS step_order FROM arms)
JOIN (${parts/steps}) USING (step_order)
