SELECT if(event_date < (SELECT make_timestamp(epoch_us(max(ingested_at)))::DATE - 30 FROM raw_events),
          'archive', 'live') AS store,
       event_date, event_count
FROM (SELECT event_date, count(*) AS event_count FROM (${parts/events}) GROUP BY ALL)
