WITH pairs AS (${variant_pairs})
SELECT experiment_id, control_users, control_conversions, treatment_users, treatment_conversions,
       absolute_uplift, relative_uplift, p_value, level AS confidence_level, ci_lower, ci_upper,
       is_significant, decision, ${parts/reason} AS reason
FROM (${parts/standard_test})
