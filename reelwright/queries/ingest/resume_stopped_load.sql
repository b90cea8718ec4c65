SELECT extract_date, id, count(*) AS row_count, sum(vote_count)::BIGINT AS total_votes
FROM ${coerce_table} JOIN extract_files USING (file_name)
GROUP BY extract_date, id
