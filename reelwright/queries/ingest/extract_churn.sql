WITH records AS (
    SELECT extract_date, typed.* EXCLUDE (file_name) FROM ${coerce_table} AS typed JOIN extract_files USING (file_name)
), listings AS (
    SELECT extract_date, id, count(*) AS records, list_sort(list(DISTINCT record)) AS content
    FROM (SELECT extract_date, id, row(*COLUMNS(* EXCLUDE extract_date)) AS record FROM records)
    GROUP BY ALL
), days AS (
    SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS day_before
    FROM (SELECT DISTINCT extract_date FROM extract_files)
), compared AS (
    SELECT extract_date, new.records, old.content AS was, new.content AS now
    FROM listings AS new
    FULL JOIN (
        SELECT days.extract_date, id, content FROM days JOIN listings ON listings.extract_date = day_before
    ) AS old USING (extract_date, id)
)
SELECT extract_date, coalesce(sum(records), 0)::BIGINT AS record_count, count(now) FILTER (was IS NULL) AS added_ids,
    count(now) FILTER (was IS NOT NULL AND was IS DISTINCT FROM now) AS changed_ids,
    count(now) FILTER (was IS NOT DISTINCT FROM now) AS unchanged_ids, count(was) FILTER (now IS NULL) AS dropped_ids
FROM days LEFT JOIN compared USING (extract_date)
GROUP BY extract_date
