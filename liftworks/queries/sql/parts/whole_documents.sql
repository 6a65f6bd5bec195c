-- The documents that have all three sections, each as a list; empty where it is no array.
SELECT document_id, json_extract(doc, '$.funnel[*]') AS funnel,
       json_extract(doc, '$.experiments[*]') AS experiments,
       json_extract(doc, '$.event_summary[*]') AS event_summary
FROM (${parts/documents})
WHERE list_has_all(json_keys(doc), ['funnel', 'experiments', 'event_summary'])
