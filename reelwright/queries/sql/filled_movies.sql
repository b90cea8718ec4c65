-- Eligible movies with means filled in, and how many standard deviations each screened value lies from its mean.
WITH filled AS (
    SELECT * REPLACE (
        coalesce(nullif(runtime, 0), sum(runtime) OVER () // count(nullif(runtime, 0)) OVER ())::BIGINT AS runtime,
        coalesce(nullif(budget, 0), sum(budget) OVER () // count(nullif(budget, 0)) OVER ())::BIGINT AS budget,
        coalesce(nullif(revenue, 0), sum(revenue) OVER () // count(nullif(revenue, 0)) OVER ())::BIGINT AS revenue,
        coalesce(nullif(vote_count, 0), sum(vote_count) OVER () // count(nullif(vote_count, 0)) OVER ())::BIGINT
            AS vote_count,
        coalesce(nullif(vote_average, 0), avg(nullif(vote_average, 0)) OVER ()) AS vote_average
    ), nullif(budget, 0) AS own_budget, nullif(revenue, 0) AS own_revenue, nullif(vote_average, 0) AS own_rating
    FROM ${eligible_movies}
)
SELECT *,
    coalesce(abs(budget - avg(budget) OVER ()) / nullif(stddev_samp(budget) OVER (), 0), 0) AS budget_z,
    coalesce(abs(revenue - avg(revenue) OVER ()) / nullif(stddev_samp(revenue) OVER (), 0), 0) AS revenue_z,
    coalesce(abs(vote_count - avg(vote_count) OVER ()) / nullif(stddev_samp(vote_count) OVER (), 0), 0) AS votes_z
FROM filled
