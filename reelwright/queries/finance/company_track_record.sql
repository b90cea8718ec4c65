WITH credits AS (
    SELECT item AS company, release_date, (revenue > budget)::INT AS hit, (revenue::DOUBLE - budget) / budget AS roi
    FROM (SELECT *, production_companies AS list_text FROM ${eligible_movies}), LATERAL ${tidy_items}
    WHERE budget > 0 AND revenue <> 0
), judged AS (
    SELECT *, count(*) OVER earlier AS movies, avg(hit) OVER earlier AS hit_rate
    FROM credits
    WINDOW earlier AS (PARTITION BY company ORDER BY release_date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT if(movies = 0, 0, 10 ** (length(movies::VARCHAR) - 1))::BIGINT AS experience,
    CASE WHEN movies = 0 THEN 'none' WHEN hit_rate > 0.5 THEN 'good' ELSE 'poor' END AS record,
    count(*) AS credit_count, avg(hit) AS profitable_share, avg(roi) FILTER (roi BETWEEN -2 AND 20) AS average_ROI
FROM judged
GROUP BY experience, record
