SELECT *, null_rows = 0 AS passed
FROM (
    SELECT unnest(['event_id', 'user_id', 'event_type', 'event_ts']) AS column_name,
           count(*) - unnest([count(event_id), count(user_id), count(event_type), count(event_ts)])
               AS null_rows,
           count(*) AS total_rows
    FROM event_loads
)
