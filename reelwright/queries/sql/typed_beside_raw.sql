WITH raw AS (SELECT *, COLUMNS(*) AS "raw_\0" FROM movie_extract)
SELECT * FROM ${typed_rows}
