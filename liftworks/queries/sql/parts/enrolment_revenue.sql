-- Each enrolment with the amounts that its user paid from then on.
SELECT e.experiment_id, e.variant, e.user_id, coalesce(sum(p.amount), 0) AS revenue
FROM (${parts/enrolments}) e
LEFT JOIN (SELECT * FROM (${parts/events}) WHERE event_type = 'purchase') p
       ON p.user_id = e.user_id AND p.event_ts >= e.assigned_at
GROUP BY ALL
