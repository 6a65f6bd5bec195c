WITH sources AS (
    SELECT user_id, source AS signup_source FROM (${parts/events}) WHERE event_type = 'signup'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id) = 1
), delays AS (
    SELECT signup_source, unnest(['page_view_to_signup', 'signup_to_purchase']) AS transition,
           unnest([epoch_us(first_signup_at) - epoch_us(first_page_view_at),
                   epoch_us(first_purchase_at) - epoch_us(first_signup_at)]) / 1e6 AS delay
    FROM sources JOIN (${user_journey}) USING (user_id)
)
SELECT signup_source, transition, count(*) AS users, avg(delay) AS mean_seconds,
       quantile_cont(delay, 0.5) AS median_seconds, quantile_cont(delay, 0.9) AS p90_seconds
FROM delays WHERE delay >= 0 GROUP BY ALL
