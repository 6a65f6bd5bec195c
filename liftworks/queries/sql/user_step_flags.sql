SELECT user_id, reached_page_view, reached_signup, reached_purchase FROM (${user_journey})
