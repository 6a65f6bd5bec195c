SELECT *, if(best_rate = 0, 0, 100 * conversion_rate / best_rate) AS pct_of_best
FROM (
    SELECT experiment_id, variant, conversion_rate,
           max(conversion_rate) OVER (PARTITION BY experiment_id) AS best_rate
    FROM (${variant_counts})
)
