SELECT * FROM ${coerce_extract}
