WITH logged AS (${parts/assignments}), wanted AS (SELECT DISTINCT experiment_id, user_id FROM logged)
SELECT event_id, user_id, experiment_id, logged.variant AS logged_variant,
       hashed.variant AS expected_variant,
       CASE WHEN experiment_id IS NULL OR logged.variant IS NULL THEN 'incomplete'
            WHEN hashed.variant IS NULL THEN 'no_valid_definition'
            WHEN hashed.variant != logged.variant THEN 'mismatch' ELSE 'match' END AS status
FROM logged LEFT JOIN (${parts/hashed}) hashed USING (experiment_id, user_id)
