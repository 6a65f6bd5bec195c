SELECT comparison_id, decision, ${parts/reason} AS reason FROM (${parts/comparisons})
