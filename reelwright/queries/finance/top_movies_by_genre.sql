SELECT genre, year, row_number() OVER (PARTITION BY genre, year ORDER BY revenue DESC, id)::INT AS place, id, title,
    revenue
FROM ${eligible_by_genre}
WHERE revenue > 0
QUALIFY place <= 10
