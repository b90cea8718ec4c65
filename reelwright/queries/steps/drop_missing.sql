SELECT * FROM ${release_year} WHERE release_date IS NOT NULL AND genres IS NOT NULL
