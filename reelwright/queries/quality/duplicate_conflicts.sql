WITH compared AS (SELECT * FROM movie), copies AS (
    SELECT id, count(*) AS row_count, count(*) FILTER (genres IS NOT NULL AND year(release_date) <= 2023) AS eligible
    FROM movie
    GROUP BY id
), versions AS (
    SELECT id, count(*) AS version_count FROM (SELECT DISTINCT * FROM movie) GROUP BY id
)
SELECT id, row_count, version_count, differing_columns, eligible NOT IN (0, row_count) AS eligibility_differs
FROM ${differing_columns} JOIN copies USING (id) JOIN versions USING (id)
