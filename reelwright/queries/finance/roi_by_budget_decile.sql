WITH financed AS (
    SELECT genres AS list_text, budget, revenue, (revenue::DOUBLE - budget) / budget AS roi,
        (1 + 10 * (rank() OVER (ORDER BY budget) - 1) // count(*) OVER ())::INT AS decile
    FROM ${eligible_movies}
    WHERE budget > 0 AND revenue <> 0
)
SELECT item AS genre, decile, count(*) AS movie_count, min(budget) AS min_budget, max(budget) AS max_budget,
    avg(revenue) AS average_revenue, avg(roi) FILTER (roi BETWEEN -2 AND 20) AS average_ROI
FROM financed, LATERAL ${tidy_items}
GROUP BY item, decile
