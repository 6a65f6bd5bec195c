SELECT document_id, 'unreadable' AS check_name, 'body' AS subject
FROM (${parts/documents}) WHERE doc IS NULL
UNION ALL
SELECT document_id, 'missing_section',
       unnest([name FOR name IN ['funnel', 'experiments', 'event_summary']
               IF NOT list_contains(json_keys(doc), name)])
FROM (${parts/documents}) WHERE doc IS NOT NULL
