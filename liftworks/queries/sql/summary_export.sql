SELECT 'funnel' AS section, step AS item, NULL::VARCHAR AS variant,
       unnest(['step_order', 'users', 'conversion_rate_pct', 'step_conversion_rate_pct']) AS field,
       unnest([step_order, users, conversion_rate_pct, step_conversion_rate_pct]) AS number_value,
       NULL::VARCHAR AS text_value
FROM (${funnel_export})
UNION ALL
SELECT 'event_summary', event_type, NULL, unnest(['count', 'unique_users']),
       unnest([event_count, unique_users]), NULL
FROM (${event_summary})
UNION ALL
SELECT 'variants', experiment_id, variant, unnest(['users', 'conversions', 'conversion_rate']),
       unnest([users, conversions, conversion_rate]), NULL
FROM (${variant_counts})
UNION ALL
SELECT 'analysis', experiment_id, NULL,
       unnest(['absolute_uplift', 'relative_uplift', 'p_value', 'ci_lower', 'ci_upper',
               'is_significant', 'decision', 'reason']),
       unnest([absolute_uplift, relative_uplift, p_value, ci_lower, ci_upper, NULL, NULL, NULL]),
       unnest([NULL, NULL, NULL, NULL, NULL, is_significant::VARCHAR, decision, reason])
FROM (${experiment_analysis})
