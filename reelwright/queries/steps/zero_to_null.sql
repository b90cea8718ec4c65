SELECT id, nullif(runtime, 0) AS runtime, nullif(budget, 0) AS budget, nullif(revenue, 0) AS revenue,
    nullif(vote_count, 0) AS vote_count, nullif(vote_average, 0) AS vote_average
FROM ${eligible_movies}
