-- The summary documents, with a null doc where the body is no JSON object.
SELECT document_id, site_id, exported_at,
       CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END::JSON AS doc
FROM summary_documents
