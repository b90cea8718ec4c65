WITH loaded AS MATERIALIZED (SELECT * FROM movie UNION ALL SELECT * FROM ${ingest_movies})
SELECT * FROM (WITH movie AS (SELECT * FROM loaded) SELECT * FROM ${analyze_genres})
