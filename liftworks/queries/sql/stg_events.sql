SELECT event_id, user_id, event_type, event_ts AS event_timestamp, properties, ingested_at, page,
       target AS click_target, source AS signup_source, plan AS purchase_plan,
       amount AS purchase_amount
FROM (${parts/events})
