WITH released AS (
    SELECT id, genre, release_date,
        if(budget > 0 AND revenue <> 0, (revenue::DOUBLE - budget) / budget, NULL) AS roi
    FROM ${eligible_by_genre}
    WHERE dayofyear(release_date) > 1
), counted AS (
    SELECT genre, a.roi, count(*) FILTER (abs(a.release_date - b.release_date) <= 7) - 1 AS rivals,
        count(*) - 1 AS around
    FROM released a JOIN released b USING (genre)
    WHERE abs(a.release_date - b.release_date) <= 182
    GROUP BY genre, a.id, a.roi
)
SELECT genre,
    CASE
        WHEN rivals * 365 < 0.75 * around * 15 THEN 'quiet'
        WHEN rivals * 365 > 1.25 * around * 15 THEN 'crowded'
        ELSE 'usual'
    END AS crowding,
    count(*) AS movie_count, avg(rivals) AS average_rivals, count(*) FILTER (roi BETWEEN -2 AND 20) AS roi_count,
    avg(roi) FILTER (roi BETWEEN -2 AND 20) AS average_ROI
FROM counted
GROUP BY genre, crowding
