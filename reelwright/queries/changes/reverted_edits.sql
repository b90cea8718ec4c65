WITH versions AS ${movie_history}
SELECT a.id, a.valid_to AS made_at, c.valid_from AS undone_at, b.id IS NULL AS was_removal,
    if(b.id IS NULL, NULL, concat_ws(
        ',',
        if(a.release_date IS DISTINCT FROM b.release_date, 'release_date', NULL),
        if(a.genres IS DISTINCT FROM b.genres, 'genres', NULL),
        if(a.budget IS DISTINCT FROM b.budget, 'budget', NULL),
        if(a.revenue IS DISTINCT FROM b.revenue, 'revenue', NULL)
    )) AS changed_columns
FROM versions a
LEFT JOIN versions b ON b.id = a.id AND b.valid_from = a.valid_to
JOIN versions c ON c.id = a.id AND c.version_no = coalesce(b.version_no, a.version_no) + 1
WHERE (b.id IS NULL OR b.valid_to = c.valid_from)
    AND a.release_date IS NOT DISTINCT FROM c.release_date AND a.genres IS NOT DISTINCT FROM c.genres
    AND a.budget IS NOT DISTINCT FROM c.budget AND a.revenue IS NOT DISTINCT FROM c.revenue
