SELECT user_id,
       min(event_ts) FILTER (event_type = 'page_view') AS first_page_view_at,
       min(event_ts) FILTER (event_type = 'signup') AS first_signup_at,
       min(event_ts) FILTER (event_type = 'purchase') AS first_purchase_at,
       count(*) FILTER (event_type = 'page_view') AS page_view_count,
       count(*) FILTER (event_type = 'click') AS click_count,
       count(*) FILTER (event_type = 'signup') AS signup_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       min(plan) FILTER (event_type = 'purchase') AS first_purchase_plan,
       min(amount) FILTER (event_type = 'purchase') AS first_purchase_amount,
       min(event_ts) FILTER (event_type = 'experiment_assignment') AS assigned_at,
       count(*) AS total_events,
       page_view_count > 0 AS reached_page_view, signup_count > 0 AS reached_signup,
       purchase_count > 0 AS reached_purchase, purchase_count > 0 AS is_converted
FROM (${parts/events}) GROUP BY user_id
