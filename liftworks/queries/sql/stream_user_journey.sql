${user_journey}
