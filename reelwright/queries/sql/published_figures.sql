-- One row per genre token and all-time figure that is published for it.
SELECT genre, figure, value
FROM (SELECT * FROM ${genre_distribution} LEFT JOIN ${average_roi_by_genre} USING (genre))
UNPIVOT INCLUDE NULLS (value FOR figure IN (movie_count, average_rating, total_revenue, average_ROI))
