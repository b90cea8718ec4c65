SELECT * FROM ${conform_schema}
