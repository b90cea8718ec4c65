SELECT genre, count(*) AS movie_count,
    count(*) - count(own_budget) AS filled_budgets,
    count(*) - count(own_revenue) AS filled_revenues,
    count(*) - count(own_rating) AS filled_ratings,
    sum(revenue)::BIGINT AS total_revenue, sum(own_revenue)::BIGINT AS reported_revenue,
    avg(vote_average) AS average_rating, avg(own_rating) AS reported_rating,
    avg(ROI) FILTER (ROI BETWEEN -2 AND 20) AS average_ROI,
    avg(ROI) FILTER (ROI BETWEEN -2 AND 20 AND own_budget IS NOT NULL AND own_revenue IS NOT NULL) AS reported_ROI
FROM ${clean_by_token}
GROUP BY genre
