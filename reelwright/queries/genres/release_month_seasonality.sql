WITH released AS (
    SELECT genre, month(release_date)::INT AS release_month, nullif(revenue, 0) AS earned,
        count(*) OVER (PARTITION BY genre) AS genre_movies,
        avg(nullif(revenue, 0)) OVER (PARTITION BY genre) AS genre_mean
    FROM ${eligible_by_genre}
)
SELECT genre, release_month, count(*) AS movie_count, count(*) / max(genre_movies) AS release_share,
    avg(earned) AS average_revenue, avg(earned) / nullif(max(genre_mean), 0) AS revenue_index
FROM released
GROUP BY genre, release_month
