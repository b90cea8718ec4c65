SELECT * FROM ${drop_missing} WHERE year <= 2023
