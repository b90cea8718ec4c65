SELECT id, year, generate_subscripts(tokens, 1)::INT AS token_no, unnest(tokens) AS genre
FROM (SELECT *, regexp_split_to_array(lower(trim(genres, ' ')), ',[[:space:]]*') AS tokens FROM ${eligible_movies})
