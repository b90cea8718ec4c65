SELECT id, release_date, genres, runtime, budget, revenue, vote_count, vote_average FROM ${dedup_movies}
