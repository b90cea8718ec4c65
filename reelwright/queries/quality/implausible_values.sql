SELECT id, rule_name, count(*) AS row_count
FROM (
    SELECT id, budget < 0 AS negative_budget, revenue < 0 AS negative_revenue, runtime < 0 AS negative_runtime,
        vote_average < 0 OR vote_average > 10 AS rating_out_of_range,
        vote_average <> 0 AND vote_count = 0 AS rating_without_votes
    FROM movie
) UNPIVOT (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE id)))
WHERE is_broken
GROUP BY id, rule_name
