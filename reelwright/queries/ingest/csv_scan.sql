SELECT * EXCLUDE (keywords) FROM ${csv_fields}
