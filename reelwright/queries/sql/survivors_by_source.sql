WITH copies AS (SELECT 'movie' AS source, * FROM movie UNION ALL SELECT 'snapshot', * FROM ${conform_schema})
SELECT * EXCLUDE (copy_no) FROM ${ranked_copies} WHERE copy_no = 1
