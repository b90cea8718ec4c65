SELECT genre, count(*) AS movie_count,
    quantile_cont(roi, 0.25) AS roi_p25, quantile_cont(roi, 0.5) AS roi_median, quantile_cont(roi, 0.75) AS roi_p75,
    (sum(revenue) - sum(budget)) / sum(budget) AS pooled_roi, avg((revenue > budget)::INT) AS profitable_share
FROM (SELECT *, (revenue::DOUBLE - budget) / budget AS roi FROM ${eligible_by_genre} WHERE budget > 0 AND revenue <> 0)
GROUP BY genre
