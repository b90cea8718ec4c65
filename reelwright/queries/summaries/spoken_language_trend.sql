WITH by_language AS (SELECT * REPLACE (spoken_languages AS genres) FROM ${dedup_movies})
SELECT * RENAME (genre AS spoken_language)
FROM (WITH movie AS (SELECT * FROM by_language) SELECT * FROM ${time_trend_analysis})
