WITH daily AS (
    SELECT experiment_id, variant, assigned_date, count(*) AS users,
           count(*) FILTER (EXISTS (
               FROM raw_events p
               WHERE p.user_id = e.user_id AND p.event_type = 'purchase' AND p.event_ts >= assigned_at
                 AND make_timestamp(epoch_us(p.event_ts))::DATE = assigned_date)) AS conversions
    FROM (SELECT *, make_timestamp(epoch_us(assigned_at))::DATE AS assigned_date
          FROM (${parts/enrolments})) e
    GROUP BY experiment_id, variant, assigned_date
), compared AS (
    SELECT d.*, coalesce(sum(b.users), 0)::BIGINT AS baseline_users,
           coalesce(sum(b.conversions), 0)::BIGINT AS baseline_conversions
    FROM daily d LEFT JOIN daily b
      ON (b.experiment_id, b.variant) = (d.experiment_id, d.variant)
     AND d.assigned_date - b.assigned_date BETWEEN 1 AND 7
    GROUP BY ALL
), scored AS (
    SELECT *, (conversions + baseline_conversions) / (users + baseline_users) AS pooled,
           if(least(users, baseline_users) < 100 OR pooled IN (0, 1), 0,
              (conversions / users - baseline_conversions / baseline_users)
              / sqrt(pooled * (1 - pooled) * (1 / users + 1 / baseline_users))) AS z
    FROM compared
)
SELECT * EXCLUDE (pooled, z, p), round(p, 6) AS p_value, p < 0.05 AND z < 0 AS is_degraded
FROM (SELECT *, ${parts/two_sided_p} AS p FROM scored)
