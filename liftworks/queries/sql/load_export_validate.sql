WITH raw_events AS (${stream_dedup}), funnel AS (${funnel_export}), pairs AS (${variant_pairs}),
faults AS (
    SELECT if(count(*) = 0, 1, 3 - count(DISTINCT step)) AS found
    FROM raw_events LEFT JOIN (${parts/steps}) ON event_type = step
    UNION ALL
    SELECT if(count(*) = 0, 1, count(*) FILTER (grew) + count(*) FILTER (conversion_rate_pct > 100))
    FROM (SELECT *, users > lag(users) OVER (ORDER BY step_order) AS grew FROM funnel)
    UNION ALL
    SELECT if(count(*) = 0, 1, 3 * count(*) - count(control_users) - count(treatment_users)
                               - count(control_users + treatment_users))
    FROM pairs
)
SELECT (SELECT count(*) FROM raw_events) AS total_events,
       (SELECT users FROM funnel WHERE step_order = 1) AS first_step_users,
       (SELECT users FROM funnel WHERE step_order = 3) AS last_step_users,
       (SELECT count(*) FROM pairs) AS experiments,
       sum(found)::BIGINT AS error_count, sum(found) = 0 AS passed
FROM faults
