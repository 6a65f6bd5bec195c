SELECT experiment_id, user_id, count(*) AS assignments, count(DISTINCT variant) AS variants,
       first(variant ORDER BY assigned_at, event_id) AS first_variant,
       last(variant ORDER BY assigned_at, event_id) AS last_variant,
       count(DISTINCT variant) > 1 AS is_crossover
FROM (${parts/assignments}) WHERE experiment_id IS NOT NULL AND variant IS NOT NULL
GROUP BY experiment_id, user_id HAVING count(*) > 1
