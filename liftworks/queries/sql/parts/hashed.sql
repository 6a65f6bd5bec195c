-- The bucket and variant for each experiment_id and user_id in "wanted" that has a definition.
SELECT experiment_id, user_id, bucket, arg_min(variant, place) AS variant
FROM (
    SELECT *, ('0x' || sha256(experiment_id || ':' || user_id)[:16])::UBIGINT / pow(2, 64) AS bucket
    FROM wanted
) JOIN (${parts/defined_arms}) USING (experiment_id)
WHERE bucket < running_total OR is_last
GROUP BY ALL
