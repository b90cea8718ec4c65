SELECT id, release_date, year(release_date)::INT AS year, genres FROM ${dedup_movies}
