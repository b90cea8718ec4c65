-- The declared fields of every record, and its keywords.
WITH named AS (
    SELECT file_name,
        fields[list_position(header, 'id')] AS id,
        fields[list_position(header, 'title')] AS title,
        fields[list_position(header, 'vote_average')] AS vote_average,
        fields[list_position(header, 'vote_count')] AS vote_count,
        fields[list_position(header, 'status')] AS status,
        fields[list_position(header, 'release_date')] AS release_date,
        fields[list_position(header, 'revenue')] AS revenue,
        fields[list_position(header, 'runtime')] AS runtime,
        fields[list_position(header, 'adult')] AS adult,
        fields[list_position(header, 'backdrop_path')] AS backdrop_path,
        fields[list_position(header, 'budget')] AS budget,
        fields[list_position(header, 'homepage')] AS homepage,
        fields[list_position(header, 'imdb_id')] AS imdb_id,
        fields[list_position(header, 'original_language')] AS original_language,
        fields[list_position(header, 'original_title')] AS original_title,
        fields[list_position(header, 'overview')] AS overview,
        fields[list_position(header, 'popularity')] AS popularity,
        fields[list_position(header, 'poster_path')] AS poster_path,
        fields[list_position(header, 'tagline')] AS tagline,
        fields[list_position(header, 'genres')] AS genres,
        fields[list_position(header, 'production_companies')] AS production_companies,
        fields[list_position(header, 'production_countries')] AS production_countries,
        fields[list_position(header, 'spoken_languages')] AS spoken_languages,
        fields[list_position(header, 'keywords')] AS keywords
    FROM ${csv_records}
    WHERE record_no > 1
), markers AS (SELECT list(marker) AS markers FROM ${missing_markers})
SELECT file_name,
    CASE WHEN NOT list_contains(markers, COLUMNS(named.* EXCLUDE file_name)) THEN COLUMNS(named.* EXCLUDE file_name) END
FROM named, markers
