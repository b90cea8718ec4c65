WITH loaded AS ${load_snapshot}
SELECT 'stopped' AS moment, * FROM ${analyze_genres}
UNION ALL SELECT 'restarted', * FROM (WITH movie AS (SELECT * FROM loaded) SELECT * FROM ${analyze_genres})
