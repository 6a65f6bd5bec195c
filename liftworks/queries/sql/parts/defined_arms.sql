-- The variants of the valid definitions, with the running total of their weights.
SELECT experiment_id, arm.name AS variant, arm.weight AS weight, place, place = arms AS is_last,
       sum(arm.weight) OVER (PARTITION BY experiment_id ORDER BY place) AS running_total
FROM (
    SELECT experiment_id, unnest(variants) AS arm, generate_subscripts(variants, 1) AS place,
           len(variants) AS arms
    FROM experiment_defs
    WHERE experiment_id IN (
        SELECT experiment_id FROM (${check_experiment_definitions}) WHERE status = 'valid')
)
