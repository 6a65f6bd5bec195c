WITH counted AS (
    SELECT document_id,
           [${parts/whole_number} FOR value IN [t -> 'count' FOR t IN event_summary]] AS counts,
           [${parts/whole_number} FOR value IN [s -> 'users' FOR s IN funnel]] AS users
    FROM (${parts/whole_documents}) ANTI JOIN (${dq_report}) USING (document_id)
)
SELECT document_id, experiment_index, list_sum(counts)::BIGINT AS total_events,
       users[1] AS first_step_users, users[-1] AS last_step_users, experiment_id, decision, p_value
FROM (${parts/document_experiments}) JOIN counted USING (document_id)
