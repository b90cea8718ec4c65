WITH raw AS ${csv_scan}
SELECT * FROM ${typed_rows}
