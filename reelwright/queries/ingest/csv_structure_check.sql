WITH declared AS (SELECT list(column_name) AS names FROM (DESCRIBE movie))
SELECT file_name,
    count(*) FILTER (record_no > 1) AS record_count,
    count(*) FILTER (len(fields) <> len(header)) AS ragged_records,
    count(*) FILTER (record_no > 1 AND contains(record, chr(10))) AS multiline_records,
    array_to_string(list_sort([n FOR n IN names IF NOT list_contains(header, n)]), ',') AS missing_columns,
    array_to_string(list_sort([n FOR n IN header IF NOT list_contains(names, n)]), ',') AS extra_columns
FROM ${csv_records}, declared
GROUP BY file_name, header, names
