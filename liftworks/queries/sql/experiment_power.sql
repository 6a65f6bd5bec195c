WITH rates AS (
    SELECT experiment_id, control_users AS nc, treatment_users AS nt,
           control_conversions / control_users AS pc,
           CASE WHEN pc > 0 AND pc * 1.1::DOUBLE < 1 THEN pc * 1.1::DOUBLE END AS pt,
           (nc * pc + nt * pt) / (nc + nt) AS pool
    FROM (${variant_pairs}) WHERE control_users > 0 AND treatment_users > 0
), errors AS (
    SELECT *, 1.959963984540054 * sqrt(pool * (1 - pool) * (1 / nc + 1 / nt)) AS threshold,
           sqrt(pc * (1 - pc) / nc + pt * (1 - pt) / nt) AS error, (pt - pc - threshold) / error AS z
    FROM rates
)
SELECT experiment_id, nc + nt AS users, pc AS control_rate,
       round(0.5 + sign(z) * (1 - ${parts/two_sided_p}) / 2, 6) AS power,
       ceil((nc + nt) * pow((threshold + 0.8416212335729143 * error) / (pt - pc), 2))::BIGINT
           AS users_needed
FROM errors
