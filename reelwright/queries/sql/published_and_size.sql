SELECT * FROM ${analyze_genres}
UNION ALL BY NAME SELECT 'movie' AS table_name, count(*) AS movie_count FROM movie
