SELECT id, runtime, budget, revenue, vote_count, vote_average FROM ${filled_movies}
