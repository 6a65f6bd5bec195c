WITH arms AS (
    SELECT experiment_id, variant, count(*) AS users, avg(revenue) AS mean,
           if(count(*) >= 100, var_samp(revenue) / count(*), NULL) AS squared_error
    FROM (${parts/enrolment_revenue}) GROUP BY ALL
), scores AS (
    SELECT experiment_id, c.users AS control_users, t.users AS treatment_users, c.mean AS control_mean,
           t.mean AS treatment_mean, sqrt(c.squared_error + t.squared_error) AS standard_error,
           if(standard_error > 0, (t.mean - c.mean) / standard_error, 0) AS z
    FROM arms c JOIN arms t USING (experiment_id)
    WHERE c.variant = 'control' AND t.variant = 'treatment'
)
SELECT * EXCLUDE (z), if(standard_error IS NULL, NULL, round(${parts/two_sided_p}, 6)) AS p_value
FROM scores
