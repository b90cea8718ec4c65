"""Schema definition for the movie table."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MOVIE_TABLE = "movie"

# The columns of the warehouse table, in table order. Only the id is required.
MOVIE_SCHEMA = StructType(
    [
        StructField("id", LongType(), nullable=False),
        StructField("title", StringType()),
        StructField("vote_average", DoubleType()),
        StructField("vote_count", LongType()),
        StructField("status", StringType()),
        StructField("release_date", DateType()),
        StructField("revenue", LongType()),
        StructField("runtime", LongType()),
        StructField("adult", BooleanType()),
        StructField("backdrop_path", StringType()),
        StructField("budget", LongType()),
        StructField("homepage", StringType()),
        StructField("imdb_id", StringType()),
        StructField("original_language", StringType()),
        StructField("original_title", StringType()),
        StructField("overview", StringType()),
        StructField("popularity", DoubleType()),
        StructField("poster_path", StringType()),
        StructField("tagline", StringType()),
        StructField("genres", StringType()),
        StructField("production_companies", StringType()),
        StructField("production_countries", StringType()),
        StructField("spoken_languages", StringType()),
    ]
)
MOVIE_COLUMNS = tuple(MOVIE_SCHEMA.names)

# Defaults for missing or unparseable values during type coercion. Unlisted columns default to null.
COERCION_DEFAULTS = {
    "id": 0,
    "vote_count": 0,
    "revenue": 0,
    "runtime": 0,
    "vote_average": 0.0,
    "popularity": 0.0,
    "adult": True,
}

# Numeric measure columns. In each of them, 0 is a sentinel for "not reported".
MEASURES = ("budget", "revenue", "runtime", "vote_count", "vote_average", "popularity")

# Deduplication keeps the row that sorts highest in this order for each id. Vote count comes first because it grows over
# time. The columns used in analyses come next, so most jobs can deduplicate without reading long text columns.
_DEDUP_PRIORITY_COLUMNS = (
    "vote_count",
    "release_date",
    "genres",
    "budget",
    "revenue",
    "vote_average",
    "runtime",
    "popularity",
)
DEDUP_ORDER = (
    *_DEDUP_PRIORITY_COLUMNS,
    *(name for name in MOVIE_COLUMNS if name not in ("id", *_DEDUP_PRIORITY_COLUMNS)),
)

# An update is a full movie record prefixed with these columns. The update that sorts highest by UPDATE_ORDER determines
# a movie's current state.
UPDATE_FIELDS = (
    StructType()
    .add("update_id", "long")
    .add("updated_at", "timestamp")
    .add("is_removed", "boolean")
)
UPDATE_ORDER = ("updated_at", "update_id")
