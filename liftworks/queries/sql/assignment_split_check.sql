SELECT *, abs(share - weight) <= 0.05 AS within_tolerance
FROM (
    SELECT experiment_id, variant, weight, count(user_id) AS users,
           count(user_id) / (SELECT greatest(count(*), 1) FROM user_profiles) AS share
    FROM (${parts/defined_arms}) LEFT JOIN (${assign_variants}) USING (experiment_id, variant)
    GROUP BY experiment_id, variant, weight
)
