SELECT * FROM ${coerce_table}
