SELECT * EXCLUDE (file_name) FROM ${coerce_table}
