SELECT experiment_id,
       max(users) FILTER (variant = 'control') AS control_users,
       max(conversions) FILTER (variant = 'control') AS control_conversions,
       max(users) FILTER (variant = 'treatment') AS treatment_users,
       max(conversions) FILTER (variant = 'treatment') AS treatment_conversions
FROM (${variant_counts}) GROUP BY experiment_id
