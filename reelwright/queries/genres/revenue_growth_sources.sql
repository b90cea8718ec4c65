WITH yearly AS (
    SELECT year, genre, count(*) AS movies, count(nullif(revenue, 0)) AS earners, avg(nullif(revenue, 0)) AS mean,
        sum(revenue) AS total
    FROM ${eligible_by_genre}
    GROUP BY year, genre
    HAVING earners > 0
)
SELECT new.year, genre, (new.total - old.total)::BIGINT AS revenue_change,
    (new.movies - old.movies) * old.total / old.movies AS volume_effect,
    (new.earners * old.movies - old.earners * new.movies) / old.movies * old.mean AS reporting_effect,
    new.earners * (new.mean - old.mean) AS earnings_effect
FROM yearly AS new JOIN yearly AS old USING (genre)
WHERE old.year = new.year - 1 AND new.year >= 2000
