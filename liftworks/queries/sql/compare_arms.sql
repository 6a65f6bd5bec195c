SELECT comparison_id, decision IS NOT NULL AS is_valid, absolute_uplift, relative_uplift, p_value,
       ci_lower, ci_upper, is_significant, decision
FROM arm_comparisons LEFT JOIN (${parts/comparisons}) USING (comparison_id)
