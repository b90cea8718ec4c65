SELECT count(*) AS rows_read, count(*) AS rows_loaded FROM movie_snapshot
