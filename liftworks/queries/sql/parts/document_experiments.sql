-- Every entry of every readable document's experiments. JSON text is a number only without quotes.
SELECT *, e ->> 'experiment_id' AS experiment_id, e ->> '$.analysis.decision' AS decision,
       if(json_exists(e, '$.experiment_id'), e ->> 'experiment_id', 'UNKNOWN') AS label,
       TRY_CAST((e -> '$.analysis.p_value')::VARCHAR AS DOUBLE) AS p_value,
       coalesce(json_extract(e, '$.variants[*]'), []) AS variants
FROM (
    SELECT document_id, site_id, exported_at, unnest(entries) AS e,
           generate_subscripts(entries, 1)::INTEGER - 1 AS experiment_index
    FROM (SELECT *, json_extract(doc, '$.experiments[*]') AS entries FROM (${parts/documents}))
)
