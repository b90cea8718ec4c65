SELECT id, genre, measure, amount,
    (amount - avg(amount) OVER peers) / nullif(stddev_samp(amount) OVER peers, 0) AS z_score
FROM ${eligible_by_genre} UNPIVOT (amount FOR measure IN (budget, revenue, vote_count))
WHERE amount <> 0
WINDOW peers AS (PARTITION BY genre, measure)
QUALIFY abs(z_score) > 3
