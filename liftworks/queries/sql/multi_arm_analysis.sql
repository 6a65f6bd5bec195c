WITH arms AS (${variant_counts}),
pairs AS (
    SELECT a.experiment_id, a.variant, c.users AS control_users, c.conversions AS control_conversions,
           a.users AS treatment_users, a.conversions AS treatment_conversions
    FROM arms a JOIN arms c ON a.experiment_id IS NOT DISTINCT FROM c.experiment_id
    WHERE c.variant = 'control' AND a.variant != 'control'
), scaled AS (
    SELECT *, p * row_number() OVER (PARTITION BY experiment_id, enough ORDER BY p DESC) AS stepped
    FROM (${parts/standard_test})
), adjusted AS (
    SELECT *, least(1, max(stepped) OVER (PARTITION BY experiment_id, enough ORDER BY p)) AS holm
    FROM scaled
)
SELECT experiment_id, variant, treatment_users AS users, treatment_conversions AS conversions,
       uplift AS absolute_uplift, if(enough, p_value, NULL) AS p_value,
       if(enough, round(holm, 6), NULL) AS adjusted_p_value, enough AND holm < 0.05 AS is_significant
FROM adjusted
