SELECT * EXCLUDE (keywords) REPLACE (try_cast(trunc(budget) AS BIGINT) AS budget) FROM movie_snapshot
