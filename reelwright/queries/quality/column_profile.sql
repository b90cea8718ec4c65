WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM movie) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
), typed AS (
    SELECT column_name, name, cell,
        if(column_type IN ('BIGINT', 'DOUBLE'), try_cast(cell AS DOUBLE), NULL) AS number,
        if(column_type = 'VARCHAR', cell, NULL) AS text
    FROM (DESCRIBE movie) LEFT JOIN cells ON name = column_name
)
SELECT column_name, count(name) AS row_count, count(name) - count(cell) AS null_count,
    count(*) FILTER (number = 0 OR trim(text, ' ') = '') AS blank_count, count(DISTINCT cell) AS distinct_count,
    min(number) AS min_value, max(number) AS max_value, max(length(text))::INT AS max_length
FROM typed
GROUP BY column_name
