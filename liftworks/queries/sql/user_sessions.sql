WITH gaps AS (
    SELECT *, epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (
               PARTITION BY user_id ORDER BY event_ts, event_id) AS gap
    FROM (${parts/events})
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800e6) OVER (
               PARTITION BY user_id ORDER BY event_ts, event_id) AS session_no
    FROM gaps
)
SELECT user_id, session_no, min(event_ts) AS started_at, max(event_ts) AS ended_at,
       count(*) AS events, count(*) FILTER (event_type = 'page_view') AS page_views,
       first(page ORDER BY event_ts, event_id) FILTER (event_type = 'page_view') AS landing_page,
       bool_or(event_type = 'purchase') AS has_purchase
FROM numbered GROUP BY ALL
