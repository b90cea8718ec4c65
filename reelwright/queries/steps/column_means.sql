SELECT (sum(runtime) // count(runtime))::BIGINT AS runtime, (sum(budget) // count(budget))::BIGINT AS budget,
    (sum(revenue) // count(revenue))::BIGINT AS revenue, (sum(vote_count) // count(vote_count))::BIGINT AS vote_count,
    avg(vote_average) AS vote_average
FROM ${zero_to_null}
