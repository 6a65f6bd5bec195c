WITH landings AS (
    SELECT user_id, page AS landing_page FROM (${parts/events}) WHERE event_type = 'page_view'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id) = 1
)
SELECT landing_page, count(*) AS users, count(first_signup_at) AS signups,
       count(first_purchase_at) AS purchasers, purchasers / users AS conversion_rate
FROM landings JOIN (${user_journey}) USING (user_id) GROUP BY landing_page
