SELECT *, unnest(tokens) AS genre, generate_subscripts(tokens, 1)::INT AS token_no,
    (revenue::DOUBLE - budget) / nullif(budget, 0) AS ROI
FROM (SELECT *, regexp_split_to_array(lower(trim(genres, ' ')), ',[[:space:]]*') AS tokens FROM ${screened_movies})
