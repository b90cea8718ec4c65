WITH scored AS (
    SELECT genre, id, vote_count, vote_average,
        (vote_average * vote_count + avg(vote_average) OVER (PARTITION BY genre) * 50) / (vote_count + 50)
            AS adjusted_rating
    FROM ${eligible_by_genre}
    WHERE vote_count > 0 AND vote_average > 0 AND vote_average <= 10
)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY adjusted_rating DESC, id)::INT AS place, * EXCLUDE (genre)
FROM scored
QUALIFY place <= 10
