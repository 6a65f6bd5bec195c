WITH accepted AS (
    FROM (${parts/submitted_events}) WHERE event_count <= 1000
    QUALIFY bool_and(errors = '') OVER (PARTITION BY request_id)
), claims AS (
    SELECT 'id ' || event_id AS id, event_ts, [0] AS turn FROM raw_events
    UNION ALL
    SELECT coalesce('id ' || sent_event_id, request_id || '/' || event_index), event_ts,
           [1, epoch_us(received_at), request_id, event_index]
    FROM accepted
    UNION ALL
    SELECT 'id ' || event_id, event_ts, [2, arrival_no] FROM event_loads
    WHERE event_id || user_id || event_type IS NOT NULL AND event_ts IS NOT NULL
), kept AS (
    SELECT make_timestamp(epoch_us(first(event_ts ORDER BY turn)))::DATE AS event_date,
           min(turn[1]) > 0 AS is_new, count(*) - 1 AS resends
    FROM claims GROUP BY id
)
SELECT if(NOT is_new AND event_date < cutoff, 'archive', 'live') AS store, event_date,
       count(*) AS event_count, count(*) FILTER (is_new) AS appended,
       sum(resends)::BIGINT AS resends_dropped
FROM kept, (SELECT make_timestamp(epoch_us(max(ingested_at)))::DATE - 30 AS cutoff FROM raw_events)
GROUP BY ALL
