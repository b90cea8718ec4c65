-- Every record of every file, the header line being number 1, with its fields unquoted.
WITH files AS (
    SELECT file_name, regexp_extract_all(csv_text, '(?:"[^"]*"?|[^"\n])+') AS records FROM extract_files
), records AS (
    SELECT file_name, generate_subscripts(records, 1) AS record_no, rtrim(unnest(records), chr(13)) AS record FROM files
), split AS (
    SELECT *, [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || record, ',((?:"[^"]*"?|[^",])*)', 1)
    ] AS fields
    FROM records
    WHERE record <> ''
)
SELECT *, first(fields) OVER (PARTITION BY file_name ORDER BY record_no) AS header FROM split
