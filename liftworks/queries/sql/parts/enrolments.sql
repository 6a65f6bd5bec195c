-- Each user's first complete assignment in each experiment.
SELECT * FROM (${parts/assignments})
WHERE experiment_id IS NOT NULL AND variant IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment_id, user_id ORDER BY assigned_at, event_id) = 1
