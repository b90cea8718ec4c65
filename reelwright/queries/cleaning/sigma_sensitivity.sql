SELECT sigmas, genre, count(*) AS movie_count, avg(vote_average) AS average_rating,
    sum(revenue)::BIGINT AS total_revenue
FROM (SELECT *, unnest(regexp_split_to_array(lower(trim(genres, ' ')), ',[[:space:]]*')) AS genre FROM ${filled_movies})
JOIN (VALUES (2), (3), (4)) limits(sigmas) ON greatest(budget_z, revenue_z, votes_z) <= sigmas
GROUP BY sigmas, genre
