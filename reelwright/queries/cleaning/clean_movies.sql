SELECT id, release_date, year, genres, runtime, budget, revenue, vote_count, vote_average FROM ${screened_movies}
