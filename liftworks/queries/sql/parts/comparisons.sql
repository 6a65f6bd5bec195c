-- The test of every valid submitted comparison. Each level's critical z is found by bisection.
WITH RECURSIVE usable AS (
    SELECT *, coalesce(confidence_level, 0.95) AS level, coalesce(min_sample_size, 100) AS minimum
    FROM arm_comparisons
    WHERE control_conversions BETWEEN 0 AND control_users
      AND treatment_conversions BETWEEN 0 AND treatment_users
      AND level > 0 AND level < 1 AND minimum >= 1
), search (level, z, stride) AS (
    SELECT DISTINCT level, 4::DOUBLE, 2::DOUBLE FROM usable
    UNION ALL
    SELECT level, z + if(${parts/two_sided_p} > 1 - level, stride, -stride), stride / 2
    FROM search WHERE stride > 1e-15
), trials AS (
    SELECT * FROM usable
    JOIN (SELECT level, arg_min(z, stride) AS critical FROM search GROUP BY level) USING (level)
)
SELECT * FROM (${parts/z_test})
