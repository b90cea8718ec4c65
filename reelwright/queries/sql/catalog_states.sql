-- The starting row of each movie, which has no update_id or updated_at, and every update.
SELECT *, false AS is_removed FROM ${dedup_movies}
UNION ALL BY NAME SELECT * EXCLUDE (received_at) FROM movie_updates
