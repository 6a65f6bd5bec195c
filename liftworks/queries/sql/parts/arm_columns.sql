-- The counts of a test, over rows with a variant and is_converted.
count(*) FILTER (variant = 'control') AS control_users,
count(*) FILTER (variant = 'control' AND is_converted) AS control_conversions,
count(*) FILTER (variant = 'treatment') AS treatment_users,
count(*) FILTER (variant = 'treatment' AND is_converted) AS treatment_conversions
