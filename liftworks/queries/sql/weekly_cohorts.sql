WITH weeks AS (
    SELECT user_id, event_type, date_trunc('week', event_date)::DATE AS week FROM (${parts/events})
), members AS (
    SELECT user_id, min(week) AS cohort_week, min(week) FILTER (event_type = 'purchase') AS bought
    FROM weeks GROUP BY user_id
), active AS (
    SELECT cohort_week, week, count(DISTINCT user_id) AS active_users
    FROM weeks JOIN members USING (user_id) GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset, count(*) AS cohort_users,
       active_users, active_users / count(*) AS retention_rate,
       count(*) FILTER (bought <= week) AS converted_users
FROM active JOIN members USING (cohort_week) GROUP BY cohort_week, week, active_users
