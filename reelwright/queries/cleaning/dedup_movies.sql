WITH copies AS (SELECT 'movie' AS source, * FROM movie)
SELECT * EXCLUDE (source, copy_no) FROM ${ranked_copies} WHERE copy_no = 1
