SELECT document_id, 'structure' AS rule_group, check_name, subject, NULL::INTEGER AS entry_index,
       NULL::INTEGER AS variant_index, NULL::VARCHAR AS detail
FROM (${dq_document})
UNION ALL
SELECT document_id, 'event_summary', check_name, subject, entry_index, NULL, NULL
FROM (${dq_event_summary})
UNION ALL
SELECT document_id, 'funnel', check_name, step, entry_index, NULL, NULL FROM (${dq_funnel})
UNION ALL
SELECT document_id, 'experiments', check_name, experiment_id, experiment_index, variant_index, NULL
FROM (${dq_experiments})
UNION ALL
SELECT document_id, 'analysis', check_name, experiment_id, experiment_index, NULL, absent_keys
FROM (${dq_analysis})
