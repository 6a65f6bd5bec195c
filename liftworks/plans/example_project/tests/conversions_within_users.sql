-- No arm can convert more users than it has.
SELECT experiment_id, variant, users, conversions
FROM fct_experiment_results
WHERE conversions > users
