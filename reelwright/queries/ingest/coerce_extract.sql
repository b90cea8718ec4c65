WITH markers AS (SELECT list(marker) AS markers FROM ${missing_markers}), raw AS (
    SELECT CASE WHEN NOT list_contains(markers, COLUMNS(e.*)) THEN COLUMNS(e.*) END FROM movie_extract e, markers
)
SELECT * FROM ${typed_rows}
