WITH loaded AS ${resume_stopped_load}, runs AS (
    SELECT day.extract_date,
        coalesce(sum(row_count) FILTER (loaded.extract_date = day.extract_date), 0)::BIGINT AS input_rows,
        coalesce(sum(row_count), 0)::BIGINT AS table_rows,
        count(DISTINCT id) AS table_ids
    FROM (SELECT DISTINCT extract_date FROM extract_files) AS day
    LEFT JOIN loaded ON loaded.extract_date <= day.extract_date
    GROUP BY day.extract_date
)
SELECT extract_date, input_rows, input_rows AS loaded_rows, input_rows AS snapshot_rows, table_rows, table_ids FROM runs
