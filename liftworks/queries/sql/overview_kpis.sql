SELECT coalesce(sum(event_count), 0)::BIGINT AS total_events,
       coalesce(max(unique_users), 0) AS unique_users
FROM (${event_summary})
