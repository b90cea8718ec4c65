WITH raw AS ${csv_fields}
SELECT * EXCLUDE (file_name) FROM ${typed_rows}
