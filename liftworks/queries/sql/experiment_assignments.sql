SELECT event_id, experiment_id, variant, user_id, assigned_at FROM (${parts/assignments})
