-- The rows of the outer table raw, in the declared types.
WITH numbers AS (
    SELECT *,
        CASE WHEN regexp_full_match(
            COLUMNS(['id', 'vote_count', 'revenue', 'runtime', 'budget', 'vote_average', 'popularity']),
            ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *|[+-]?(?i:inf|infinity)'
        ) THEN trim(COLUMNS(['id', 'vote_count', 'revenue', 'runtime', 'budget', 'vote_average', 'popularity']))
        END AS "number_\0"
    FROM raw
), typed AS (
    SELECT * REPLACE (
        coalesce(try_cast(trunc(try_cast(number_id AS DECIMAL(38, 18))) AS BIGINT), 0) AS id,
        coalesce(try_cast(trunc(try_cast(number_vote_count AS DECIMAL(38, 18))) AS BIGINT), 0) AS vote_count,
        coalesce(try_cast(trunc(try_cast(number_revenue AS DECIMAL(38, 18))) AS BIGINT), 0) AS revenue,
        coalesce(try_cast(trunc(try_cast(number_runtime AS DECIMAL(38, 18))) AS BIGINT), 0) AS runtime,
        try_cast(trunc(try_cast(number_budget AS DECIMAL(38, 18))) AS BIGINT) AS budget,
        coalesce(try_cast(number_vote_average AS DOUBLE), 0) AS vote_average,
        coalesce(try_cast(number_popularity AS DOUBLE), 0) AS popularity,
        lower(adult) IS DISTINCT FROM 'false' AS adult,
        CASE WHEN regexp_full_match(release_date, '\d{4}-\d\d-\d\d')
            AND release_date BETWEEN '1677-09-22' AND '2262-04-11' THEN try_cast(release_date AS DATE)
        END AS release_date
    )
    FROM numbers
)
SELECT COLUMNS(lambda name: name NOT LIKE 'number%') FROM typed
