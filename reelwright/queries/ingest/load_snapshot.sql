SELECT * FROM movie UNION ALL SELECT * FROM ${conform_schema}
