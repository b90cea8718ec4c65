WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS size, count(DISTINCT id) OVER () AS movies FROM ${clean_by_genre}
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movie_count,
    count(*) * max(a.movies) / (max(a.size) * max(b.size)) AS lift,
    avg(a.vote_average) AS average_rating, sum(a.revenue)::BIGINT AS total_revenue
FROM members a JOIN members b ON a.id = b.id AND a.genre < b.genre
GROUP BY a.genre, b.genre
