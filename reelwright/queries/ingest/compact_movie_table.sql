SELECT year(release_date)::INT AS year, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
    count(DISTINCT id) AS id_count
FROM (SELECT *, count(*) AS copies FROM movie GROUP BY ALL)
GROUP BY ALL
