-- The distinct, non-empty items of the list in the outer column list_text.
SELECT DISTINCT item
FROM (SELECT trim(unnest(string_split(lower(list_text), ',')), E' \t\n\f\r' || chr(11)) AS item)
WHERE item <> ''
