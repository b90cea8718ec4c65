WITH made AS (
    SELECT item AS country, genre, revenue, count(DISTINCT id) OVER (PARTITION BY item) AS movies
    FROM (SELECT id, genre, revenue, production_countries AS list_text FROM ${eligible_by_genre}), LATERAL ${tidy_items}
)
SELECT country, genre, count(*) AS movie_count, count(*) / movies AS genre_share,
    coalesce(sum(revenue), 0)::BIGINT AS total_revenue
FROM made
GROUP BY country, genre, movies
