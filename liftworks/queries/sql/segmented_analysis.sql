WITH sliced AS (
    SELECT experiment_id, variant, is_converted, unnest(['country', 'device', 'channel']) AS dimension,
           unnest([country, device, channel]) AS segment
    FROM (${parts/assignments}) LEFT JOIN user_profiles USING (user_id)
), pairs AS (SELECT experiment_id, dimension, segment, ${parts/arm_columns} FROM sliced GROUP BY ALL)
SELECT experiment_id, dimension, segment, ${parts/decision_columns} FROM (${parts/standard_test})
