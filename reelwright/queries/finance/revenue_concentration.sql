WITH earners AS (
    SELECT genre, revenue, row_number() OVER ranking AS place, sum(revenue) OVER ranking AS so_far,
        count(*) OVER (PARTITION BY genre) AS n, sum(revenue) OVER (PARTITION BY genre) AS total
    FROM ${eligible_by_genre}
    WHERE revenue > 0
    WINDOW ranking AS (PARTITION BY genre ORDER BY revenue DESC, id)
), gaps AS (
    SELECT genre, sum(abs(a.revenue - b.revenue)) / 2 AS gap FROM earners a JOIN earners b USING (genre) GROUP BY genre
)
SELECT genre, n AS movie_count, total::BIGINT AS total_revenue, gap / (n * total) AS gini,
    sum(revenue) FILTER (place <= ceil(n / 100)) / total AS top_percent_share,
    min(place) FILTER (2 * so_far >= total) AS movies_for_half
FROM earners JOIN gaps USING (genre)
GROUP BY genre, n, total, gap
