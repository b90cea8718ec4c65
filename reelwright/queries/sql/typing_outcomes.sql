-- One row per typed field of the raw records, with what typing makes of it.
WITH fields AS (
    SELECT raw_id, column_name, raw_value
    FROM (SELECT id AS raw_id, * FROM movie_extract)
    UNPIVOT INCLUDE NULLS (
        raw_value FOR column_name
        IN (id, vote_count, revenue, runtime, budget, vote_average, popularity, adult, release_date)
    )
), read AS (
    SELECT *, try_cast(trim(raw_value) AS DECIMAL(38, 18)) AS number FROM fields
)
SELECT raw_id, column_name, raw_value,
    CASE
        WHEN raw_value IS NULL OR raw_value IN ${missing_markers} THEN 'missing'
        WHEN column_name = 'adult' THEN if(lower(raw_value) IN ('true', 'false'), 'kept', 'unreadable')
        WHEN column_name = 'release_date' THEN if(
            regexp_full_match(raw_value, '\d{4}-\d\d-\d\d')
                AND try_cast(raw_value AS DATE) BETWEEN DATE '1677-09-22' AND DATE '2262-04-11',
            'kept', 'unreadable'
        )
        WHEN NOT regexp_full_match(raw_value, ' *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|inf) *') THEN 'unreadable'
        WHEN column_name IN ('vote_average', 'popularity') THEN if(try_cast(raw_value AS DOUBLE) = 0, 'zero', 'kept')
        WHEN try_cast(trunc(number) AS BIGINT) IS NULL THEN 'unreadable'
        WHEN number <> trunc(number) THEN 'truncated'
        ELSE if(number = 0, 'zero', 'kept')
    END AS outcome
FROM read
