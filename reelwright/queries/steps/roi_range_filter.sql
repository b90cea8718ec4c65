SELECT genre, count(*) FILTER (ROI < -2) AS below_count, count(*) FILTER (ROI BETWEEN -2 AND 20) AS kept_count,
    count(*) FILTER (ROI > 20) AS above_count
FROM ${roi_projection}
GROUP BY genre
