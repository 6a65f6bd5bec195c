WITH appended AS (SELECT arrival_no FROM (${stream_dedup}) ANTI JOIN raw_events USING (event_id))
SELECT load_id, count(*) AS submitted,
       count(*) FILTER (arrival_no IN (FROM appended)) AS inserted,
       count(*) FILTER (arrival_no NOT IN (FROM appended)) AS skipped,
       count(*) FILTER (event_id IS NULL OR user_id IS NULL OR event_type IS NULL
                        OR event_ts IS NULL) AS incomplete
FROM event_loads GROUP BY load_id
