SELECT id, genre, budget, revenue, ROI FROM ${clean_by_token}
