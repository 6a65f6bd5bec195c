SELECT * FROM (VALUES ('page_view', 1), ('signup', 2), ('purchase', 3)) AS steps (step, step_order)
