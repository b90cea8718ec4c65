SELECT id,
    coalesce(runtime, trunc(median(runtime) OVER ())::BIGINT) AS runtime,
    coalesce(budget, trunc(median(budget) OVER ())::BIGINT) AS budget,
    coalesce(revenue, trunc(median(revenue) OVER ())::BIGINT) AS revenue,
    coalesce(vote_count, trunc(median(vote_count) OVER ())::BIGINT) AS vote_count,
    coalesce(vote_average, median(vote_average) OVER ()) AS vote_average
FROM ${zero_to_null}
