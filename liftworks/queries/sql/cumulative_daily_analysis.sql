WITH known AS (
    SELECT experiment_id, variant, as_of_date,
           make_timestamp(epoch_us(first_purchase_at))::DATE <= as_of_date AS is_converted
    FROM (SELECT DISTINCT event_date AS as_of_date FROM (${parts/events}))
    JOIN (${parts/assignments}) ON make_timestamp(epoch_us(assigned_at))::DATE <= as_of_date
), pairs AS (SELECT experiment_id, as_of_date, ${parts/arm_columns} FROM known GROUP BY ALL)
SELECT experiment_id, as_of_date, ${parts/decision_columns} FROM (${parts/standard_test})
