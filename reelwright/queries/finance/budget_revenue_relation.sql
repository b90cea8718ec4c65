SELECT genre, count(*) AS movie_count,
    if(min(budget) < max(budget), regr_slope(revenue, budget), NULL) AS slope,
    if(min(budget) < max(budget), regr_intercept(revenue, budget), NULL) AS intercept,
    if(min(budget) < max(budget) AND min(revenue) < max(revenue), corr(revenue, budget), NULL) AS correlation
FROM ${clean_by_token}
GROUP BY genre
