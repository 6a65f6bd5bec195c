-- A buyer without a signup points to a lost signup event.
SELECT user_id, first_purchase_at
FROM fct_user_journey
WHERE reached_purchase AND NOT reached_signup
