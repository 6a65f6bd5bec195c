-- Each request once, with its list of events as JSON; null if the body has the wrong shape.
SELECT request_id, received_at, endpoint,
       CASE WHEN json_type(document) != 'OBJECT' THEN NULL
            WHEN endpoint = '/ingest' AND json_type(document, '$.events') = 'ARRAY'
                THEN document -> '$.events'
            WHEN endpoint = '/ingest/single' AND document IS NOT NULL
                THEN ('[' || document || ']')::JSON END AS list
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM ingest_requests)
