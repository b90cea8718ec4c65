-- levenshtein compares bytes, so each pair of titles is first spelled in an alphabet of one byte per code point.
WITH titled AS (
    SELECT id, release_date, regexp_extract_all(lower(trim(title, ' ')), '(?s).') AS letters FROM ${dedup_movies}
), pairs AS (
    SELECT a.id, b.id AS match_id, a.letters AS ours, b.letters AS theirs,
        list_distinct(a.letters || b.letters) AS alphabet
    FROM titled a JOIN titled b ON a.release_date = b.release_date AND a.id <> b.id
    WHERE len(a.letters) >= 8 AND len(b.letters) >= 8
)
SELECT id, match_id,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN ours], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN theirs], '')
    )::INT AS distance
FROM pairs
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, match_id) = 1
