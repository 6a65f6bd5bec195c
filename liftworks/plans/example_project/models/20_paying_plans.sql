-- The plans that earn money, with what a buyer is worth. Builds on the model before it.
SELECT purchase_plan, revenue / buyers AS revenue_per_buyer
FROM plan_revenue
WHERE revenue > 0
