SELECT column_name,
    count(*) FILTER (outcome = 'missing') AS missing_count,
    count(*) FILTER (outcome = 'unreadable') AS unreadable_count,
    count(*) FILTER (outcome = 'truncated') AS truncated_count,
    count(*) FILTER (outcome = 'zero') AS zero_count,
    count(*) FILTER (outcome = 'kept') AS kept_count
FROM (DESCRIBE movie) LEFT JOIN ${typing_outcomes} USING (column_name)
WHERE column_type <> 'VARCHAR'
GROUP BY column_name
