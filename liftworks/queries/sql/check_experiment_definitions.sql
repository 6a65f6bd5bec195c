WITH measured AS (
    SELECT experiment_id, coalesce(target_metric, 'purchase') AS target_metric,
           coalesce(len(variants), 0)::INTEGER AS variant_count,
           len(list_distinct([v.name FOR v IN variants])) AS names,
           CASE WHEN len([v FOR v IN variants IF v.name IS NULL OR v.weight IS NULL]) = 0
                THEN coalesce(list_sum([v.weight FOR v IN variants]), 0) END AS weight_sum
    FROM experiment_defs
)
SELECT * EXCLUDE (names),
       CASE WHEN weight_sum IS NULL THEN 'incomplete'
            WHEN abs(weight_sum - 1) > 0.001 THEN 'bad_weights'
            WHEN variant_count < 2 THEN 'too_few_variants'
            WHEN names < variant_count THEN 'repeated_name' ELSE 'valid' END AS status
FROM measured
