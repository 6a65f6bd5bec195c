SELECT document_id, count(check_name) = 0 AS passed, count(check_name) AS error_count
FROM summary_documents LEFT JOIN (${dq_report}) USING (document_id) GROUP BY document_id
