SELECT * EXCLUDE (update_id, updated_at, received_at, is_removed), update_id, updated_at
FROM movie_updates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, update_id DESC) = 1 AND NOT is_removed
