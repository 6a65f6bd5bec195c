WITH loaded AS (SELECT *, NULL::TIMESTAMPTZ AS ingested_at FROM (${parts/log_after_loads})),
earlier AS (${build_marts}),
later AS (WITH raw_events AS (FROM loaded) FROM (${build_marts}))
SELECT 'published' AS stage, * FROM earlier
UNION ALL SELECT 'loaded', * FROM earlier WHERE kind = 'table'
UNION ALL SELECT 'loaded', * FROM later WHERE kind = 'view'
UNION ALL SELECT 'rebuilt', * FROM later
