WITH counted AS (
    SELECT request_id, json_array_length(list)::BIGINT AS event_count,
           if(list IS NULL, NULL, coalesce(invalid, 0)) AS invalid_count
    FROM (${parts/requests})
    LEFT JOIN (
        SELECT request_id, count(*) AS invalid FROM (${validate_events}) WHERE NOT is_valid GROUP BY ALL
    ) USING (request_id)
)
SELECT request_id,
       CASE WHEN event_count IS NULL THEN 'malformed' WHEN event_count = 0 THEN 'empty'
            WHEN event_count > 1000 THEN 'too_large' WHEN invalid_count > 0 THEN 'invalid_event'
            ELSE 'ok' END AS status,
       event_count, invalid_count
FROM counted
