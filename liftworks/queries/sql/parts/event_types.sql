'page_view', 'click', 'signup', 'purchase', 'experiment_assignment', 'custom'
