-- Per id of the outer table compared, the columns in which its rows are not all equal.
WITH cells AS (
    SELECT * FROM (SELECT id, COLUMNS(* EXCLUDE id)::VARCHAR FROM compared)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE id)))
), differing AS (
    SELECT id, name FROM (SELECT DISTINCT * FROM cells) GROUP BY id, name HAVING count(*) > 1
), declared AS (SELECT list(column_name) AS names FROM (DESCRIBE movie))
SELECT id, string_agg(name, ',' ORDER BY list_position(names, name)) AS differing_columns
FROM differing, declared
GROUP BY id
