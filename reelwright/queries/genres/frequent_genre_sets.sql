WITH RECURSIVE members AS (
    SELECT id, genre, count(DISTINCT id) OVER () AS movies FROM ${eligible_by_genre}
), supporters AS (
    SELECT id, genre AS genre_set, genre AS last, 1 AS set_size, movies FROM members
    UNION ALL
    SELECT id, genre_set || ',' || genre, genre, set_size + 1, members.movies
    FROM supporters JOIN members USING (id)
    WHERE genre > last
    QUALIFY count(*) OVER (PARTITION BY genre_set, genre) >= greatest(3, members.movies / 200)
)
SELECT genre_set, set_size, count(*) AS movie_count, count(*) / movies AS support
FROM supporters
GROUP BY genre_set, set_size, movies
HAVING count(*) >= greatest(3, movies / 200)
