WITH credits AS (
    SELECT item AS company, id, year, vote_average, revenue
    FROM (SELECT *, production_companies AS list_text FROM ${eligible_movies}), LATERAL ${tidy_items}
), main AS (
    SELECT company, genre AS main_genre
    FROM credits JOIN ${eligible_by_genre} USING (id)
    GROUP BY company, genre
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, genre) = 1
)
SELECT company, count(*) AS movie_count, min(year) AS first_year, max(year) AS last_year,
    avg(nullif(vote_average, 0)) AS average_rating, coalesce(sum(revenue), 0)::BIGINT AS total_revenue, main_genre
FROM credits LEFT JOIN main USING (company)
GROUP BY company, main_genre
