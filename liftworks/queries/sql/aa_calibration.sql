WITH dummies AS (SELECT 'aa_' || range AS experiment_id FROM range(1, 101)),
splits AS (
    SELECT *, if(sha256(experiment_id || ':' || user_id)[:2] < '80', 'control', 'treatment') AS variant
    FROM (SELECT user_id, is_converted, 'aa_' || unnest(range(1, 101)) AS experiment_id
          FROM (${user_journey}))
), trials AS (
    SELECT experiment_id, ${parts/arm_columns},
           0.95::DOUBLE AS level, 1.959963984540054::DOUBLE AS critical, 100 AS minimum
    FROM dummies LEFT JOIN splits USING (experiment_id) GROUP BY experiment_id
)
SELECT experiment_id, ${parts/decision_columns} FROM (${parts/z_test})
