SELECT *, count(*) AS occurrences
FROM (SELECT 'raw_events' AS table_name, event_type FROM raw_events
      UNION ALL SELECT 'event_loads', event_type FROM event_loads)
WHERE event_type NOT IN (${parts/event_types}) GROUP BY ALL
