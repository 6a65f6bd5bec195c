-- The tail comes from the power series of the incomplete gamma function.
WITH arms AS (
    SELECT experiment_id, variant, weight, count(user_id) AS observed
    FROM (${parts/defined_arms}) LEFT JOIN (${parts/enrolments}) USING (experiment_id, variant)
    WHERE weight > 0 GROUP BY ALL
), expectations AS (
    SELECT *, weight * sum(observed) OVER experiment / sum(weight) OVER experiment AS expected
    FROM arms WINDOW experiment AS (PARTITION BY experiment_id)
), fits AS (
    SELECT experiment_id, sum(observed)::BIGINT AS users, (count(*) - 1)::INTEGER AS df,
           sum(pow(observed - expected, 2) / expected) AS x
    FROM expectations GROUP BY experiment_id HAVING count(*) > 1 AND sum(observed) > 0
), tails AS (
    SELECT *, CASE WHEN x = 0 THEN 1 WHEN x > 4 * df + 200 THEN 0 ELSE greatest(0, 1 - list_sum(
               [exp((df / 2 + k) * ln(x / 2) - x / 2 - lgamma(df / 2 + k + 1))
                FOR k IN range(4 * df + 400)])) END AS p
    FROM fits
)
SELECT experiment_id, users, round(x, 6) AS chi_square, df AS degrees_of_freedom,
       round(p, 6) AS p_value, p < 0.001 AS is_mismatch
FROM tails
