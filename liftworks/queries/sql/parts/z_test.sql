-- The unrounded test of each row of "trials": four counts, a level, its critical z and a minimum.
WITH rates AS (
    SELECT *, coalesce(control_conversions / nullif(control_users, 0), 0) AS pc,
           coalesce(treatment_conversions / nullif(treatment_users, 0), 0) AS pt,
           (control_conversions + treatment_conversions)
               / nullif(control_users + treatment_users, 0) AS pool,
           least(control_users, treatment_users) >= minimum AS enough
    FROM trials
), scores AS (
    SELECT *, pt - pc AS uplift, coalesce((pt - pc) / nullif(pc, 0), 0) AS lift,
           CASE WHEN enough AND pool > 0 AND pool < 1
                THEN (pt - pc) / sqrt(pool * (1 - pool) * (1 / control_users + 1 / treatment_users))
                ELSE 0 END AS z,
           critical * sqrt(pc * (1 - pc) / greatest(control_users, 1)
                           + pt * (1 - pt) / greatest(treatment_users, 1)) AS margin
    FROM rates
), tails AS (
    SELECT *, ${parts/two_sided_p} AS p,
           if(enough, uplift - margin, 0) AS low, if(enough, uplift + margin, 0) AS high
    FROM scores
)
SELECT *, p < 1 - level AS is_significant,
       CASE WHEN NOT enough THEN 'INCONCLUSIVE'
            WHEN p < 1 - level AND low > 0 THEN 'SHIP' ELSE 'DO NOT SHIP' END AS decision,
       if(enough, round(uplift, 6) + 0, uplift) AS absolute_uplift,
       if(enough, round(lift, 4) + 0, lift) AS relative_uplift,
       round(p, 6) AS p_value, round(low, 6) + 0 AS ci_lower, round(high, 6) + 0 AS ci_upper
FROM tails
