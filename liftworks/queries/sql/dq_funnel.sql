WITH docs AS (SELECT document_id, funnel FROM (${parts/whole_documents})),
entries AS (
    SELECT document_id, place::INTEGER - 1 AS entry_index, e ->> 'step' AS step,
           TRY_CAST((e -> 'users')::VARCHAR AS DOUBLE) AS users,
           TRY_CAST((e -> 'conversion_rate_pct')::VARCHAR AS DOUBLE) AS rate
    FROM (SELECT document_id, unnest(funnel) AS e, generate_subscripts(funnel, 1) AS place FROM docs)
)
SELECT document_id, if(len(funnel) = 0, 'empty', 'wrong_steps') AS check_name,
       NULL::INTEGER AS entry_index, NULL::VARCHAR AS step
FROM docs WHERE [e ->> 'step' FOR e IN funnel] IS DISTINCT FROM ['page_view', 'signup', 'purchase']
UNION ALL
SELECT document_id, 'bad_rate', entry_index, step FROM entries WHERE rate < 0 OR rate > 100
UNION ALL
SELECT document_id, 'not_decreasing', entry_index, step FROM entries
QUALIFY users > lag(users) OVER (PARTITION BY document_id ORDER BY entry_index)
