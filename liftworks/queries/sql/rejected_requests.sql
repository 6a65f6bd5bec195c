WITH first_faults AS (
    SELECT request_id, min(event_index) AS place, arg_min(errors, event_index) AS fields
    FROM (${validate_events}) WHERE NOT is_valid GROUP BY request_id
)
SELECT DISTINCT request_id, received_at, endpoint, body, status,
       CASE status
           WHEN 'malformed' THEN 'the body is not the JSON object that the endpoint takes'
           WHEN 'empty' THEN 'the request has no events'
           WHEN 'too_large' THEN event_count || ' events exceed the limit of 1000'
           ELSE format('{} of {} events are invalid; event {} fails on {}',
                       invalid_count, event_count, place, fields) END AS errors
FROM ingest_requests JOIN (${validate_requests}) USING (request_id)
LEFT JOIN first_faults USING (request_id)
WHERE status != 'ok'
