SELECT 'movie' AS table_name, count(*) AS row_count FROM movie_snapshot
