WITH plans AS (
    SELECT plan, sum(amount) AS revenue FROM (${parts/events}) WHERE event_type = 'purchase' GROUP BY ALL
)
SELECT 'model' AS kind, 'plan_revenue' AS name, count(*) AS row_count, true AS passed FROM plans
UNION ALL
SELECT 'model', 'paying_plans', count(*), true FROM plans WHERE revenue > 0
UNION ALL
SELECT 'test', 'buyers_have_signed_up', count(*), count(*) = 0
FROM (${user_journey}) WHERE purchase_count > 0 AND signup_count = 0
UNION ALL
SELECT 'test', 'conversions_within_users', count(*), count(*) = 0
FROM (${experiment_results}) WHERE conversions > users
