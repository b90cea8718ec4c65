WITH measures AS (
    SELECT unnest(['budget', 'revenue', 'runtime', 'vote_count', 'vote_average', 'popularity']) AS measure,
        unnest(range(6)) AS place
), reported AS (
    SELECT id, measure, amount
    FROM ${eligible_movies}
    UNPIVOT (amount FOR measure IN (budget, revenue, runtime, vote_count, vote_average, popularity))
    WHERE amount <> 0
), ranked AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, a.amount AS x, b.amount AS y,
        (rank() OVER (pair ORDER BY a.amount) + count(*) OVER (pair ORDER BY a.amount)) / 2 AS x_rank,
        (rank() OVER (pair ORDER BY b.amount) + count(*) OVER (pair ORDER BY b.amount)) / 2 AS y_rank
    FROM reported a JOIN reported b USING (id)
    WINDOW pair AS (PARTITION BY a.measure, b.measure)
)
SELECT measure_a, measure_b, count(x) AS movie_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
    if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS spearman
FROM (SELECT a.measure AS measure_a, b.measure AS measure_b FROM measures a JOIN measures b ON a.place < b.place)
LEFT JOIN ranked USING (measure_a, measure_b)
GROUP BY measure_a, measure_b
