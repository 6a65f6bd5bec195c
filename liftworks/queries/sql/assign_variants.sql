WITH wanted AS (
    SELECT unnest((SELECT list(experiment_id) FROM experiment_defs)) AS experiment_id, user_id
    FROM user_profiles
)
${parts/hashed}
