WITH loaded AS MATERIALIZED (
    SELECT *, false AS withdrawn FROM movie
    UNION ALL
    SELECT records.* EXCLUDE (file_name), extract_date = (SELECT min(extract_date) FROM extract_files)
    FROM ${coerce_table} AS records JOIN extract_files USING (file_name)
)
SELECT 'loaded' AS moment, * FROM (WITH movie AS (SELECT * EXCLUDE (withdrawn) FROM loaded) SELECT * FROM ${published_and_size})
UNION ALL
SELECT 'withdrawn', *
FROM (WITH movie AS (SELECT * EXCLUDE (withdrawn) FROM loaded WHERE NOT withdrawn) SELECT * FROM ${published_and_size})
