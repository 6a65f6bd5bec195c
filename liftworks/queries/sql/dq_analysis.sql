WITH entries AS (
    SELECT *, [name FOR name IN ['absolute_uplift', 'ci_lower', 'ci_upper', 'decision',
                                 'is_significant', 'p_value', 'reason', 'relative_uplift']
               IF NOT list_contains(json_keys(e, '$.analysis'), name)] AS missing
    FROM (${parts/document_experiments}) SEMI JOIN (${parts/whole_documents}) USING (document_id)
    WHERE len(variants) > 0
), findings AS (
    SELECT *, unnest(
               CASE WHEN json_type(e, '$.analysis') IS DISTINCT FROM 'OBJECT' THEN ['missing_analysis']
                    ELSE [if(len(missing) > 0, 'missing_fields', NULL),
                          if(p_value < 0 OR p_value > 1, 'bad_p_value', NULL),
                          if(decision IN ('SHIP', 'DO NOT SHIP', 'INCONCLUSIVE'), NULL, 'bad_decision')]
               END) AS check_name
    FROM entries
)
SELECT document_id, experiment_index, check_name, label AS experiment_id,
       if(check_name = 'missing_fields', array_to_string(missing, ','), NULL) AS absent_keys
FROM findings WHERE check_name IS NOT NULL
