SELECT * EXCLUDE (first_purchase_amount, first_purchase_at) FROM (${parts/assignments})
