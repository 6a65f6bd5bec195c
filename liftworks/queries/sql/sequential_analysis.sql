WITH pairs AS (SELECT * EXCLUDE (p_value, decision) FROM (${cumulative_daily_analysis})),
ratios AS (
    SELECT *, pool * (1 - pool) * (1 / control_users + 1 / treatment_users) AS v,
           CASE WHEN enough AND v > 0
                THEN ln(v / (v + 0.0004)) / 2 + 0.0004 * uplift * uplift / (2 * v * (v + 0.0004))
                ELSE 0 END AS log_ratio
    FROM (${parts/standard_test})
), looks AS (
    SELECT *, exp(-greatest(0, max(log_ratio) OVER (PARTITION BY experiment_id ORDER BY as_of_date)))
               AS always_valid
    FROM ratios
)
SELECT experiment_id, as_of_date, uplift AS absolute_uplift, p_value,
       round(always_valid, 6) AS always_valid_p_value, always_valid < 0.05 AS can_stop
FROM looks
