SELECT genre, count(*) AS movie_count, avg(vote_average) AS average_rating, sum(revenue)::BIGINT AS total_revenue
FROM ${clean_by_token}
GROUP BY genre
