SELECT id, regexp_replace(normalized, ',[[:space:]]*', '|', 'g') AS tags,
    len(string_split(genres, ','))::INT AS tag_count
FROM ${normalize_tags}
