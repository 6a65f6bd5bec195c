-- The events that the requests to "endpoints" add to the log.
SELECT * FROM (
    SELECT * FROM (${parts/submitted_events})
    WHERE endpoint IN (FROM endpoints) AND event_count <= 1000
    QUALIFY bool_and(errors = '') OVER (PARTITION BY request_id)
)
WHERE sent_event_id IS NULL OR sent_event_id NOT IN (SELECT event_id FROM raw_events)
QUALIFY sent_event_id IS NULL
     OR row_number() OVER (PARTITION BY sent_event_id ORDER BY received_at, request_id, event_index) = 1
