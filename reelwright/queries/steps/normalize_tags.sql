SELECT id, genres, lower(trim(genres, ' ')) AS normalized FROM ${eligible_movies}
