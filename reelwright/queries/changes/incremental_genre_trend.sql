SELECT year(release_date)::INT AS year, item AS genre, count(*) AS movie_count,
    avg(nullif(vote_average, 0)) AS average_rating, coalesce(sum(revenue), 0)::BIGINT AS total_revenue
FROM (SELECT *, genres AS list_text FROM ${apply_updates}), LATERAL ${tidy_items}
WHERE year(release_date) BETWEEN 2000 AND 2023
GROUP BY ALL
