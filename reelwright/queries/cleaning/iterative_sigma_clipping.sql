WITH RECURSIVE kept AS (
    SELECT 0 AS passed, id, budget, revenue, vote_count FROM ${filled_movies}
    UNION ALL
    SELECT passed + 1, id, budget, revenue, vote_count
    FROM kept
    WHERE passed < 10
    QUALIFY (
        abs(budget - avg(budget) OVER ()) > 3 * stddev_samp(budget) OVER ()
        OR abs(revenue - avg(revenue) OVER ()) > 3 * stddev_samp(revenue) OVER ()
        OR abs(vote_count - avg(vote_count) OVER ()) > 3 * stddev_samp(vote_count) OVER ()
    ) IS NOT TRUE
)
SELECT id, nullif(max(passed), 10) + 1 AS removed_in_round FROM kept GROUP BY id
