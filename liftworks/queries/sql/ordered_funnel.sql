-- From each view, go to the first signup that follows, and from there to the first purchase.
WITH chains AS (
    SELECT v.user_id, epoch_us(s.event_ts) - epoch_us(v.event_ts) AS to_signup,
           epoch_us(p.event_ts) - epoch_us(v.event_ts) AS to_purchase
    FROM (FROM raw_events WHERE event_type = 'page_view') v
    ASOF LEFT JOIN (FROM raw_events WHERE event_type = 'signup') s
         ON v.user_id = s.user_id AND v.event_ts <= s.event_ts
    ASOF LEFT JOIN (FROM raw_events WHERE event_type = 'purchase') p
         ON s.user_id = p.user_id AND s.event_ts <= p.event_ts
), reached AS (
    SELECT [count(DISTINCT user_id), count(DISTINCT user_id) FILTER (to_signup <= 168 * 3600e6),
            count(DISTINCT user_id) FILTER (to_purchase <= 168 * 3600e6)] AS counts
    FROM chains
)
SELECT step, step_order, (FROM reached)[step_order] AS users,
       100 * (FROM reached)[step_order] / nullif((FROM reached)[1], 0) AS conversion_rate_pct
FROM (${parts/steps})
