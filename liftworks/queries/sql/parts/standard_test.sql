-- The test at 95% and 100 users of each row of "pairs" that has both arms.
WITH trials AS (
    SELECT *, 0.95::DOUBLE AS level, 1.959963984540054::DOUBLE AS critical, 100 AS minimum
    FROM pairs WHERE control_users > 0 AND treatment_users > 0
)
SELECT * FROM (${parts/z_test})
