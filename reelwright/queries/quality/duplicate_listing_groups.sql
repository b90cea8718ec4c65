WITH RECURSIVE listed AS (
    SELECT id, release_date, nullif(lower(trim(imdb_id, ' ')), '') AS outside,
        nullif(lower(trim(title, ' ')), '') AS name
    FROM ${dedup_movies}
), links AS (
    SELECT a.id, b.id AS other FROM listed a JOIN listed b USING (outside)
    UNION SELECT a.id, b.id FROM listed a JOIN listed b USING (name, release_date)
), reached AS (
    SELECT id, id AS other FROM listed
    UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
