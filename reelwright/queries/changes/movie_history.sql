WITH counted AS (
    SELECT id, updated_at, is_removed, release_date, genres, budget, revenue
    FROM movie_updates
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY update_id DESC) = 1
), turns AS (
    SELECT *
    FROM counted
    WINDOW past AS (PARTITION BY id ORDER BY updated_at)
    QUALIFY is_removed OR lag(is_removed, 1, true) OVER past
        OR release_date IS DISTINCT FROM lag(release_date) OVER past OR genres IS DISTINCT FROM lag(genres) OVER past
        OR budget IS DISTINCT FROM lag(budget) OVER past OR revenue IS DISTINCT FROM lag(revenue) OVER past
), periods AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to FROM turns
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY updated_at)::INT AS version_no, updated_at AS valid_from,
    valid_to,
    release_date, genres, budget, revenue
FROM periods
WHERE NOT is_removed
