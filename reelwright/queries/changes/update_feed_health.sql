WITH updates AS (
    SELECT id, update_id, updated_at, received_at, count(*) AS deliveries,
        (epoch_us(received_at) - epoch_us(updated_at)) / 3600e6 AS hours
    FROM movie_updates
    GROUP BY ALL
), judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM updates other
        WHERE other.id = u.id AND other.received_at < u.received_at
            AND (other.updated_at, other.update_id) > (u.updated_at, u.update_id)
    ) AS is_stale
    FROM updates u
)
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date, count(*) AS update_count,
    sum(deliveries - 1)::BIGINT AS redelivery_count, count(*) FILTER (hours > 1) AS over_hour_count,
    count(*) FILTER (hours > 24) AS over_day_count, count(*) FILTER (is_stale) AS stale_count,
    max(hours) AS max_delay_hours
FROM judged
GROUP BY received_date
