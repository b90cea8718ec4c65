SELECT * FROM ${coerce_extract} UNION ALL SELECT * FROM ${conform_schema}
