WITH windowed AS (
    SELECT *, make_timestamp(epoch_us(updated_at))::DATE - unnest(range(7))::INT AS window_start
    FROM movie_updates
    WHERE NOT is_removed AND vote_count IS NOT NULL
), gains AS (
    SELECT window_start, id,
        last(vote_count ORDER BY updated_at, update_id) - first(vote_count ORDER BY updated_at, update_id) AS vote_gain
    FROM windowed
    GROUP BY window_start, id
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY vote_gain DESC, id)::INT AS place, id,
    vote_gain
FROM gains
WHERE vote_gain > 0
QUALIFY place <= 10
