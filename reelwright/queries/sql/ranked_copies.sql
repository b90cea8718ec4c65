-- The rows of the table and of the snapshot, numbered within each id so that the survivor is 1.
SELECT *, row_number() OVER (
    PARTITION BY source, id
    ORDER BY vote_count DESC NULLS LAST, release_date DESC NULLS LAST, genres DESC NULLS LAST, budget DESC NULLS LAST,
        revenue DESC NULLS LAST, vote_average DESC NULLS LAST, runtime DESC NULLS LAST, popularity DESC NULLS LAST,
        title DESC NULLS LAST, status DESC NULLS LAST, adult DESC NULLS LAST, backdrop_path DESC NULLS LAST,
        homepage DESC NULLS LAST, imdb_id DESC NULLS LAST, original_language DESC NULLS LAST,
        original_title DESC NULLS LAST, overview DESC NULLS LAST, poster_path DESC NULLS LAST, tagline DESC NULLS LAST,
        production_companies DESC NULLS LAST, production_countries DESC NULLS LAST, spoken_languages DESC NULLS LAST
) AS copy_no
FROM copies
