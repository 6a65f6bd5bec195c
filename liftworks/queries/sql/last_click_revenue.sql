WITH typed AS (${parts/events}),
clicks AS (
    SELECT user_id, event_ts, target FROM typed WHERE event_type = 'click'
    QUALIFY event_id = max(event_id) OVER (PARTITION BY user_id, event_ts)
)
SELECT c.user_id IS NOT NULL AS has_click, c.target AS click_target, count(*) AS purchases,
       count(DISTINCT p.user_id) AS buyers, coalesce(sum(p.amount), 0) AS revenue
FROM (FROM typed WHERE event_type = 'purchase') p
ASOF LEFT JOIN clicks c ON p.user_id = c.user_id AND p.event_ts >= c.event_ts
GROUP BY ALL
