SELECT id,
    CASE
        WHEN m.release_date IS NULL THEN 'no_release_date'
        WHEN m.genres IS NULL THEN 'no_genres'
        WHEN year(m.release_date) > 2023 THEN 'after_2023'
        WHEN budget_z > 3 THEN 'budget_outlier'
        WHEN revenue_z > 3 THEN 'revenue_outlier'
        WHEN votes_z > 3 THEN 'vote_count_outlier'
    END AS reason
FROM ${dedup_movies} m LEFT JOIN ${filled_movies} USING (id)
WHERE reason IS NOT NULL
