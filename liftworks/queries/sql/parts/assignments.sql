-- Every assignment event, with whether and when its user first purchased.
WITH typed AS (${parts/events}),
buyers AS (
    SELECT user_id, min(amount) AS first_purchase_amount, min(event_ts) AS first_purchase_at
    FROM typed WHERE event_type = 'purchase' GROUP BY user_id
)
SELECT event_id, experiment_id, variant, user_id, event_ts AS assigned_at,
       first_purchase_at IS NOT NULL AS is_converted, first_purchase_amount, first_purchase_at
FROM typed LEFT JOIN buyers USING (user_id)
WHERE event_type = 'experiment_assignment'
