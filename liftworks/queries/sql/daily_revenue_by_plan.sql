WITH purchases AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS nth
    FROM (${parts/events}) WHERE event_type = 'purchase'
), daily AS (
    SELECT event_date, plan AS purchase_plan, count(*) AS purchases,
           count(*) FILTER (nth = 1) AS new_buyers, coalesce(sum(amount), 0) AS revenue
    FROM purchases GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY purchase_plan ORDER BY event_date) AS running_revenue
FROM daily
