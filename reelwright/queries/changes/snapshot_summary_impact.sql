WITH loaded AS ${load_snapshot}
SELECT genre, figure, old.value AS old_value, new.value AS new_value,
    (new.value - old.value) / nullif(abs(old.value), 0) AS relative_change
FROM ${published_figures} AS old
FULL JOIN (WITH movie AS (SELECT * FROM loaded) SELECT * FROM ${published_figures}) AS new USING (genre, figure)
