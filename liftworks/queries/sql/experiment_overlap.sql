WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY experiment_id) AS users FROM (${parts/enrolments})
)
SELECT a.experiment_id AS experiment_a, b.experiment_id AS experiment_b, a.users AS users_a,
       b.users AS users_b, count(*) AS shared_users,
       count(*) FILTER (a.variant = 'treatment' AND b.variant = 'treatment') AS both_treated,
       count(*) / (a.users + b.users - count(*)) AS jaccard
FROM members a JOIN members b ON a.user_id = b.user_id AND a.experiment_id < b.experiment_id
GROUP BY a.experiment_id, b.experiment_id, a.users, b.users
