SELECT experiment_id, ${parts/decision_columns} FROM (${experiment_analysis})
