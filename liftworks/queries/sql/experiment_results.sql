SELECT experiment_id, variant, count(*) AS users, count(*) FILTER (is_converted) AS conversions,
       ((2000000 * conversions + users) // (2 * users)) / 1000000 AS conversion_rate,
       coalesce(avg(first_purchase_amount), 0) AS avg_revenue
FROM (${parts/assignments}) GROUP BY experiment_id, variant
