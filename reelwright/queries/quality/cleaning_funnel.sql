WITH pairs AS ${clean_by_token}
SELECT 1 AS stage_no, 'loaded' AS stage, count(*) AS row_count FROM movie
UNION ALL SELECT 2, 'deduplicated', count(DISTINCT id) FROM movie
UNION ALL SELECT 3, 'complete', count(*) FROM ${drop_missing}
UNION ALL SELECT 4, 'up_to_2023', count(*) FROM ${year_cutoff}
UNION ALL SELECT 5, 'inliers', count(*) FROM ${clean_movies}
UNION ALL SELECT 6, 'pairs', count(*) FROM pairs
UNION ALL SELECT 7, 'trend_pairs', count(*) FROM pairs WHERE year >= 2000
UNION ALL SELECT 8, 'roi_pairs', count(*) FROM pairs WHERE ROI BETWEEN -2 AND 20
