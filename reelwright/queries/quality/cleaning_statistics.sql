WITH known AS (
    SELECT * FROM (SELECT id, COLUMNS(* EXCLUDE id)::DOUBLE FROM ${zero_to_null})
    UNPIVOT INCLUDE NULLS (known FOR measure IN (COLUMNS(* EXCLUDE id)))
), means AS (
    SELECT *, avg(known) OVER (PARTITION BY measure) AS mean FROM known
), filled AS (
    SELECT *, if(measure = 'vote_average', mean, trunc(mean)) AS fill, coalesce(known, fill) AS filled FROM means
), spread AS (
    SELECT *, avg(filled) OVER (PARTITION BY measure) AS centre,
        if(measure IN ('budget', 'revenue', 'vote_count'), 3 * stddev_samp(filled) OVER (PARTITION BY measure), NULL)
            AS reach
    FROM filled
)
SELECT measure, count(known) AS known_count, count(id) - count(known) AS filled_count, max(mean) AS known_mean,
    max(fill) AS fill_value, avg(filled) AS filled_mean, stddev_samp(filled) AS filled_stddev,
    max(centre - reach) AS lower_bound, max(centre + reach) AS upper_bound,
    count(*) FILTER (abs(filled - centre) > reach) AS outside_count
FROM (SELECT unnest(['runtime', 'budget', 'revenue', 'vote_count', 'vote_average']) AS measure)
LEFT JOIN spread USING (measure)
GROUP BY measure
