SELECT step, step_order, users_reached AS users, conversion_rate_pct,
       CASE WHEN step_order = 1 THEN 100 ELSE coalesce(step_conversion_rate_pct, 0) END
           AS step_conversion_rate_pct
FROM (${funnel_mart}) WHERE total_users > 0 ORDER BY step_order
