${parts/log_after_loads}
