SELECT * EXCLUDE (avg_revenue) FROM (${experiment_results})
ORDER BY experiment_id NULLS LAST, variant NULLS LAST
