WITH amounts AS (
    SELECT id, year // 10 AS decade, measure, nullif(amount, 0) AS amount,
        [g FOR g IN [trim(t, E' \t\n\f\r' || chr(11)) FOR t IN string_split(lower(genres), ',')] IF g <> ''][1] AS lead
    FROM ${eligible_movies} UNPIVOT INCLUDE NULLS (amount FOR measure IN (budget, revenue))
), offers AS (
    SELECT id, measure, amount,
        if(lead IS NULL, NULL, sum(amount) OVER era // count(amount) OVER era) AS by_decade,
        if(lead IS NULL, NULL, sum(amount) OVER kind // count(amount) OVER kind) AS by_genre,
        sum(amount) OVER everything // count(amount) OVER everything AS overall
    FROM amounts
    WINDOW era AS (PARTITION BY measure, lead, decade), kind AS (PARTITION BY measure, lead),
        everything AS (PARTITION BY measure)
), filled AS (
    SELECT id, measure, coalesce(amount, by_decade, by_genre, overall)::BIGINT AS filled,
        CASE
            WHEN amount IS NOT NULL THEN 'reported'
            WHEN by_decade IS NOT NULL THEN 'genre_decade'
            WHEN by_genre IS NOT NULL THEN 'genre'
            WHEN overall IS NOT NULL THEN 'all'
        END AS source
    FROM offers
)
SELECT id, b.filled AS budget, b.source AS budget_source, r.filled AS revenue, r.source AS revenue_source
FROM filled b JOIN filled r USING (id)
WHERE b.measure = 'budget' AND r.measure = 'revenue'
