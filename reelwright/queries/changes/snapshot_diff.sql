WITH sides AS ${survivors_by_source}, compared AS (SELECT * EXCLUDE (source) FROM sides)
SELECT id,
    CASE WHEN old.source IS NULL THEN 'added' WHEN new.source IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    differing_columns AS changed_columns, new.vote_count - old.vote_count AS vote_change
FROM (SELECT * FROM sides WHERE source = 'movie') AS old
FULL JOIN (SELECT * FROM sides WHERE source = 'snapshot') AS new USING (id)
LEFT JOIN ${differing_columns} USING (id)
WHERE change_type <> 'changed' OR differing_columns IS NOT NULL
