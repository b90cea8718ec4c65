WITH counted AS (
    SELECT year, genre, vote_average, revenue FROM ${clean_by_genre}
    UNION ALL SELECT year, NULL, vote_average, revenue FROM ${clean_movies}
), periods AS (
    SELECT *, unnest(['year', 'decade', 'all']) AS period_type, unnest([year, year // 10 * 10, NULL]) AS period_start
    FROM counted
)
SELECT period_type, period_start, genre,
    count(*) AS movie_count, avg(vote_average) AS average_rating, sum(revenue)::BIGINT AS total_revenue
FROM periods
GROUP BY period_type, period_start, genre
