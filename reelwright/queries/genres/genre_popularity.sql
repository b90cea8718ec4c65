SELECT year, genre, count(*) AS movie_count, avg(popularity) AS average_popularity
FROM ${clean_by_token}
GROUP BY year, genre
