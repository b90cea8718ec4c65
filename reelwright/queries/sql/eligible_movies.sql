SELECT *, year(release_date)::INT AS year
FROM ${dedup_movies}
WHERE genres IS NOT NULL AND year(release_date) <= 2023
