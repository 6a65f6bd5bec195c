SELECT *, previous_decision = 'SHIP' AS is_regression
FROM (
    SELECT document_id, experiment_index, site_id, experiment_id, exported_at,
           lag(decision) OVER (PARTITION BY site_id, experiment_id
                               ORDER BY exported_at, document_id, experiment_index) AS previous_decision,
           decision
    FROM (${parts/document_experiments})
    WHERE site_id IS NOT NULL AND exported_at IS NOT NULL AND experiment_id IS NOT NULL
      AND decision IN ('SHIP', 'DO NOT SHIP', 'INCONCLUSIVE')
)
WHERE decision != previous_decision
