WITH days AS (
    SELECT DISTINCT make_timestamp(epoch_us(updated_at))::DATE AS as_of_date FROM movie_updates
), standing AS (
    SELECT as_of_date, genres AS list_text, vote_count, revenue
    FROM days JOIN ${catalog_states} ON updated_at IS NULL OR make_timestamp(epoch_us(updated_at))::DATE <= as_of_date
    QUALIFY row_number() OVER (PARTITION BY as_of_date, id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
        AND NOT is_removed
)
SELECT as_of_date, item AS genre, count(*) AS movie_count, coalesce(sum(vote_count), 0)::BIGINT AS total_votes,
    coalesce(sum(revenue), 0)::BIGINT AS total_revenue
FROM standing, LATERAL ${tidy_items}
GROUP BY as_of_date, item
