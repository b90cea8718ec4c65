SELECT id, token_no, genre, year, budget, revenue, vote_average FROM ${clean_by_token}
