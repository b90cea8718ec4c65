WITH raw AS (
    SELECT * EXCLUDE (file_name) REPLACE (CASE
        WHEN regexp_full_match(release_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN release_date[:10]
        WHEN regexp_full_match(release_date, '\d{4}-\d\d') THEN release_date || '-01'
        WHEN regexp_full_match(release_date, '\d{4}') THEN release_date || '-01-01'
        ELSE regexp_replace(release_date, '^(\d\d)/(\d\d)/(\d{4})$', '\3-\2-\1')
    END AS release_date)
    FROM ${csv_scan}
)
SELECT * FROM ${typed_rows}
