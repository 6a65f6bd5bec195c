SELECT make_timestamptz(epoch_us(date_trunc('hour', make_timestamp(epoch_us(event_ts))))) AS hour_start,
       event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users
FROM raw_events GROUP BY ALL
