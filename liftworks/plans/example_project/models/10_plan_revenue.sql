-- Purchases, buyers and revenue per plan.
SELECT purchase_plan,
       count(*) AS purchases,
       count(DISTINCT user_id) AS buyers,
       coalesce(sum(purchase_amount), 0) AS revenue
FROM stg_events
WHERE event_type = 'purchase'
GROUP BY purchase_plan
