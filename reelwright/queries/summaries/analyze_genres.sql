SELECT 'time_trend_analysis' AS table_name, * FROM ${time_trend_analysis}
UNION ALL BY NAME SELECT 'genre_distribution' AS table_name, * FROM ${genre_distribution}
UNION ALL BY NAME SELECT 'average_roi_by_genre' AS table_name, * FROM ${average_roi_by_genre}
