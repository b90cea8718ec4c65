WITH trend AS ${time_trend_analysis}, series AS (
    SELECT year::INT AS year, genre, coalesce(movie_count, 0) AS movie_count,
        coalesce(total_revenue, 0) AS total_revenue
    FROM (SELECT genre, unnest(range(2000, 2024)) AS year FROM (SELECT DISTINCT genre FROM trend))
    LEFT JOIN trend USING (year, genre)
)
SELECT *,
    if(lag(movie_count) OVER past > 0, movie_count / lag(movie_count) OVER past - 1, NULL) AS count_growth,
    if(lag(total_revenue) OVER past > 0, total_revenue / lag(total_revenue) OVER past - 1, NULL) AS revenue_growth,
    avg(movie_count) OVER (past ROWS 2 PRECEDING) AS count_3y_mean,
    rank() OVER (PARTITION BY year ORDER BY movie_count DESC)::INT AS count_rank
FROM series
WINDOW past AS (PARTITION BY genre ORDER BY year)
