control_users, control_conversions, treatment_users, treatment_conversions, p_value, decision
