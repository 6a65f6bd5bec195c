SELECT document_id, experiment_index, variant_index, site_id, exported_at, experiment_id,
       v ->> 'name' AS variant,
       if(json_type(v, '$.users') LIKE '%BIGINT', TRY_CAST(v ->> 'users' AS BIGINT), NULL) AS users,
       if(json_type(v, '$.conversions') LIKE '%BIGINT', TRY_CAST(v ->> 'conversions' AS BIGINT), NULL)
           AS conversions,
       TRY_CAST((v -> 'conversion_rate')::VARCHAR AS DOUBLE) AS conversion_rate, p_value, decision
FROM (
    SELECT *, unnest(variants) AS v, generate_subscripts(variants, 1)::INTEGER - 1 AS variant_index
    FROM (${parts/document_experiments})
)
