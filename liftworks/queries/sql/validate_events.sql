SELECT request_id, event_index, errors = '' AS is_valid, errors FROM (${parts/submitted_events})
