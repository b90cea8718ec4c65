WITH copies AS (SELECT 'movie' AS source, * FROM movie), ranked AS ${ranked_copies}, best AS (
    SELECT id, arg_min(release_date, copy_no) AS release_date, arg_min(genres, copy_no) AS genres,
        arg_min(nullif(budget, 0), copy_no) AS budget, arg_min(nullif(revenue, 0), copy_no) AS revenue,
        arg_min(nullif(vote_average, 0), copy_no) AS vote_average, arg_min(nullif(runtime, 0), copy_no) AS runtime
    FROM ranked
    GROUP BY id
)
SELECT id, best.release_date, best.genres, coalesce(best.budget, own.budget) AS budget,
    coalesce(best.revenue, own.revenue) AS revenue, coalesce(best.vote_average, own.vote_average) AS vote_average,
    coalesce(best.runtime, own.runtime) AS runtime,
    concat_ws(
        ',',
        if(best.release_date IS DISTINCT FROM own.release_date, 'release_date', NULL),
        if(best.genres IS DISTINCT FROM own.genres, 'genres', NULL),
        if(best.budget IS DISTINCT FROM nullif(own.budget, 0), 'budget', NULL),
        if(best.revenue IS DISTINCT FROM nullif(own.revenue, 0), 'revenue', NULL),
        if(best.vote_average IS DISTINCT FROM nullif(own.vote_average, 0), 'vote_average', NULL),
        if(best.runtime IS DISTINCT FROM nullif(own.runtime, 0), 'runtime', NULL)
    ) AS recovered_columns
FROM best JOIN ranked AS own USING (id)
WHERE copy_no = 1
