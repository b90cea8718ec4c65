WITH states AS (
    SELECT false AS refreshed, * FROM ${dedup_movies} UNION ALL SELECT true, * FROM ${upsert_snapshot}
), lists AS (
    SELECT refreshed, id, release_date, revenue, dimension, list_text
    FROM states UNPIVOT (list_text FOR dimension IN (genres, production_companies, production_countries, spoken_languages))
), listed AS (
    SELECT lists.*, item AS member FROM lists, LATERAL ${tidy_items}
), members AS (
    SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY min(refreshed), member) AS member_key, member
    FROM listed GROUP BY dimension, member
)
SELECT dimension, member_key, member, id, release_date, revenue
FROM members LEFT JOIN (SELECT * FROM listed WHERE refreshed) USING (dimension, member)
