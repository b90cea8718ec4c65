SELECT measure, filled_mean AS mean, filled_stddev AS stddev
FROM ${cleaning_statistics}
WHERE measure IN ('budget', 'revenue', 'vote_count')
