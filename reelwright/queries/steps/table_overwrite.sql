WITH movie AS ${conform_schema}
SELECT * FROM ${genre_distribution}
