"""Extract themes (groups of frequently co-occurring words) from plot overviews.

Themes are the leading factors of the word correlation matrix, varimax-rotated for sparse loadings (Rohe and Zeng,
"Vintage factor analysis with varimax", 2023). Correlations are stratified by genre combination, so words that co-occur
only because they share a genre do not form a theme.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    explode,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reelwright.functions.lists import tidy_items
from reelwright.functions.measures import reported, sum_or_zero
from reelwright.models.features import words
from reelwright.operators.dedup import top_per_group
from reelwright.operators.factors import vector_sum, compute_word_factors
from reelwright.operators.joins import attach
from reelwright.plans.cleaning import get_eligible_movies
from reelwright.rules import DEFAULT_RULES, Rules
from reelwright.sources.scratch import store

# Minimum document frequency: a vocabulary word must appear in at least this many overviews.
_MIN_WORD_FREQUENCY = 5
# Maximum document frequency, as a fraction of all overviews. Filters out stop words.
_STOP_WORD_THRESHOLD = 0.2
_KEYWORDS_PER_THEME = 8


def assign_themes(
    movies: DataFrame, themes: int = 12, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign each eligible movie with an overview its top ``theme``, with that theme's ``keywords`` and ``strength``.

    Strength is roughly the number of words whose variance the theme explains; noise alone reaches 1 or 2. The
    vocabulary size is not capped. An overview with no vocabulary words gets a null theme.
    """
    documents = store(
        get_eligible_movies(
            movies, ["genres", "revenue", "vote_average", "overview"], rules
        )
        .filter(col("overview").isNotNull())
        .withColumns({"genres": tidy_items("genres"), "words": words("overview")})
        .drop("overview")
    )
    # L2-normalise each overview's word vector so that long overviews do not dominate.
    tokens_df = documents.rows.select(
        col("id").alias("text"),
        xxhash64(sort_array("genres")).alias("stratum"),
        F.pow(size("words"), -0.5).alias("weight"),
        explode("words").alias("word"),
    )
    word_counts_df = tokens_df.groupBy("word").count()
    vocabulary = store(
        word_counts_df.filter(
            col("count").between(
                _MIN_WORD_FREQUENCY, documents.row_count * _STOP_WORD_THRESHOLD
            )
        )
    )
    loadings, strengths = compute_word_factors(
        attach(tokens_df, vocabulary, ["word"]), themes
    )
    if not strengths:
        column_types = {"theme": "int", "keywords": "string", "strength": "double"}
        return documents.rows.withColumns(
            {
                name: lit(None).cast(data_type)
                for name, data_type in column_types.items()
            }
        )

    scores = attach(tokens_df, loadings.select("word", "vector"), ["word"]).groupBy(
        col("text").alias("id")
    )
    scores = scores.agg(vector_sum("vector", len(strengths)).alias("scores")).filter(
        array_max("scores") > 0
    )
    top_theme_df = scores.select(
        "id",
        (array_position("scores", array_max("scores")) - 1).cast("int").alias("theme"),
    )
    theme_metadata = {
        "keywords": _get_top_keywords(loadings.rows, len(strengths)),
        "strength": strengths,
    }
    themed_df = documents.rows.join(top_theme_df, "id", "left")
    return themed_df.withColumns(
        {name: get(lit(values), "theme") for name, values in theme_metadata.items()}
    )


def _get_top_keywords(loadings_df: DataFrame, themes: int) -> list[str]:
    positive_loadings_df = loadings_df.select(
        "word", posexplode("vector").alias("theme", "loading")
    ).filter(col("loading") > 0)
    top_rows = (
        top_per_group(
            positive_loadings_df,
            ["theme"],
            [F.round("loading", 9).desc(), "word"],
            _KEYWORDS_PER_THEME,
        )
        .orderBy("place")
        .collect()
    )
    return [
        ", ".join(row.word for row in top_rows if row.theme == theme)
        for theme in range(themes)
    ]


def theme_trend(themed_df: DataFrame) -> DataFrame:
    """Aggregate movie count, reported rating, revenue and primary genre distribution by theme and release year.

    A high ``genre_count`` and a low ``top_genre_share`` indicate a cross-genre theme.
    """
    per_genre_df = themed_df.groupBy(
        "theme", "keywords", "strength", "year", get("genres", 0).alias("genre")
    ).agg(
        count("*").alias("n"),
        F.sum(reported("vote_average")).alias("rating_sum"),
        count(reported("vote_average")).alias("rating_count"),
        F.sum("revenue").alias("revenue"),
    )
    top_genre = F.min(
        when(col("genre").isNotNull(), struct((-col("n")).alias("lag"), "genre", "n"))
    )
    yearly_df = per_genre_df.groupBy("theme", "keywords", "strength", "year").agg(
        F.sum("n").alias("movie_count"),
        try_divide(F.sum("rating_sum"), F.sum("rating_count")).alias("average_rating"),
        sum_or_zero("revenue").alias("total_revenue"),
        count("genre").alias("genre_count"),
        top_genre["genre"].alias("top_genre"),
        (top_genre["n"] / F.sum("n")).alias("top_genre_share"),
    )
    return yearly_df.withColumn(
        "year_share",
        col("movie_count") / F.sum("movie_count").over(Window.partitionBy("year")),
    )
