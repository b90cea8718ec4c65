SELECT year, genre, count(*) AS movie_count, avg(vote_average) AS average_rating, sum(revenue)::BIGINT AS total_revenue
FROM ${clean_by_token}
WHERE year BETWEEN 2000 AND 2023
GROUP BY year, genre
