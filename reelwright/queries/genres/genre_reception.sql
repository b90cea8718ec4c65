SELECT genre, year // 10 * 10 AS decade, count(*) AS movie_count, sum(vote_count)::BIGINT AS total_votes,
    avg(vote_average) AS average_rating, sum(vote_average * vote_count) / sum(vote_count) AS weighted_rating,
    median(vote_average) AS median_rating
FROM ${eligible_by_genre}
WHERE vote_count > 0 AND vote_average > 0
GROUP BY genre, decade
