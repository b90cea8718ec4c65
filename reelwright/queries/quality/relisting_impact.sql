WITH listings AS (
    SELECT genre, group_id, revenue,
        row_number() OVER (PARTITION BY genre, group_id ORDER BY nullif(revenue, 0) DESC NULLS LAST) = 1 AS counts
    FROM ${eligible_by_genre} JOIN ${duplicate_listing_groups} USING (id)
)
SELECT genre, count(*) AS listing_count, count(DISTINCT group_id) AS movie_count,
    coalesce(sum(revenue), 0)::BIGINT AS listed_revenue,
    coalesce(sum(revenue) FILTER (counts), 0)::BIGINT AS movie_revenue
FROM listings
GROUP BY genre
