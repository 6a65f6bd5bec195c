WITH docs AS (SELECT document_id, event_summary AS entries FROM (${parts/whole_documents}))
SELECT document_id, 'empty' AS check_name, NULL::VARCHAR AS subject, NULL::INTEGER AS entry_index
FROM docs WHERE len(entries) = 0
UNION ALL
SELECT document_id, 'missing_type',
       unnest([name FOR name IN ['page_view', 'signup', 'purchase']
               IF NOT list_contains([e ->> 'event_type' FOR e IN entries], name)]), NULL
FROM docs WHERE len(entries) > 0
UNION ALL
SELECT document_id, 'bad_count', e ->> 'event_type', place::INTEGER - 1
FROM (SELECT document_id, unnest(entries) AS e, generate_subscripts(entries, 1) AS place FROM docs)
WHERE TRY_CAST((e -> 'count')::VARCHAR AS DOUBLE) <= 0
