SELECT a.event_id, a.user_id, experiment_id, variant, assigned_at, min(p.event_ts) AS converted_at
FROM (${parts/assignments}) a JOIN raw_events p ON p.user_id = a.user_id
WHERE p.event_type = 'purchase'
  AND epoch_us(p.event_ts) - epoch_us(assigned_at) BETWEEN 0 AND 168 * 3600e6
GROUP BY ALL
