WITH reported AS (
    SELECT measure, amount, if(source = 'movie', amount, NULL) AS old, if(source = 'snapshot', amount, NULL) AS new
    FROM ${survivors_by_source}
    UNPIVOT (amount FOR measure IN (budget, revenue, runtime, vote_count, vote_average, popularity))
    WHERE amount <> 0
), gaps AS (
    SELECT *, abs(
        count(old) OVER (same ORDER BY amount) / nullif(count(old) OVER same, 0)
        - count(new) OVER (same ORDER BY amount) / nullif(count(new) OVER same, 0)
    ) AS gap
    FROM reported
    WINDOW same AS (PARTITION BY measure)
)
SELECT measure, count(old) AS old_count, count(new) AS new_count, avg(old) AS old_mean, avg(new) AS new_mean,
    max(gap) AS ks_distance
FROM (SELECT unnest(['budget', 'revenue', 'runtime', 'vote_count', 'vote_average', 'popularity']) AS measure)
LEFT JOIN gaps USING (measure)
GROUP BY measure
