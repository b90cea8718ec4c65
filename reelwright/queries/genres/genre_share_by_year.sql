WITH parts AS (
    SELECT id, year, genre, coalesce(revenue, 0) AS revenue, count(*) OVER (PARTITION BY id) AS n FROM ${clean_by_genre}
), years AS (
    SELECT year, count(*) AS movies, sum(revenue) AS earned
    FROM (SELECT DISTINCT id, year, revenue FROM parts) GROUP BY year
)
SELECT year, genre, sum(1 / n) AS movie_credit, sum(revenue / n) AS revenue_credit,
    movie_credit / movies AS movie_share, revenue_credit / nullif(earned, 0) AS revenue_share
FROM parts JOIN years USING (year)
GROUP BY year, genre, movies, earned
