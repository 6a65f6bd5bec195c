WITH docs AS (${parts/whole_documents}),
entries AS (FROM (${parts/document_experiments}) SEMI JOIN docs USING (document_id))
SELECT document_id, 'empty' AS check_name, NULL::INTEGER AS experiment_index,
       NULL::INTEGER AS variant_index, NULL::VARCHAR AS experiment_id
FROM docs WHERE len(experiments) = 0
UNION ALL
SELECT document_id, 'no_variants', experiment_index, NULL, label FROM entries WHERE len(variants) = 0
UNION ALL
SELECT document_id,
       unnest(['missing_' || arm FOR arm IN ['control', 'treatment']
               IF NOT list_contains([v ->> 'name' FOR v IN variants], arm)]),
       experiment_index, NULL, label
FROM entries WHERE len(variants) > 0
UNION ALL
SELECT document_id, 'no_users', experiment_index, place::INTEGER - 1, label
FROM (SELECT *, unnest(variants) AS v, generate_subscripts(variants, 1) AS place FROM entries)
WHERE TRY_CAST((v -> 'users')::VARCHAR AS DOUBLE) <= 0
