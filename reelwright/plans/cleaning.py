"""Clean the movie records appended to the warehouse table by successive loads.

The result depends on the order of the steps: deduplicate by id, drop incomplete and future movies, impute missing
measures, and only then remove outliers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    equal_null,
    explode,
    get,
    posexplode,
    struct,
    when,
    year,
)

from reelwright.functions.dates import decade_of
from reelwright.functions.lists import matching_condition_names, split_tags, tidy_items
from reelwright.functions.measures import reported
from reelwright.operators.dedup import deduplicate_by_max
from reelwright.operators.imputation import impute, impute_from_peers, zero_to_null
from reelwright.operators.outliers import any_outlier
from reelwright.operators.statistics import mean_filled_moments, with_summary
from reelwright.rules import DEFAULT_RULES, Rules
from reelwright.schema import MEASURES, DEDUP_ORDER

STATISTICS = "statistics"


def get_tiebreak_columns(columns: Sequence[str]) -> Sequence[str]:
    """Return the prefix of ``DEDUP_ORDER`` that determines the given columns.

    Duplicates that tie through the last requested column agree on all requested columns. Later columns therefore need
    not be read or shuffled, and every job still sees the same deduplicated records.
    """
    return DEDUP_ORDER[: 1 + max(map(DEDUP_ORDER.index, columns))]


def deduplicate_movies(
    movies: DataFrame, columns: Sequence[str] = DEDUP_ORDER
) -> DataFrame:
    """Return ``id`` and the given columns of the highest-ranked record for each id."""
    deduplicated = deduplicate_by_max(
        movies.select("id", *get_tiebreak_columns(columns)), ["id"]
    )
    return deduplicated.select("id", *dict.fromkeys(columns))


def coalesce_duplicates(
    movies: DataFrame,
    columns: Sequence[str] = (
        "release_date",
        "genres",
        "budget",
        "revenue",
        "vote_average",
        "runtime",
    ),
) -> DataFrame:
    """Deduplicate by id, filling each missing value from the highest-ranked duplicate that has it.

    The filled columns are listed in ``recovered_columns``. A newer record may lack its date or genres, which would
    otherwise cause cleaning to drop the whole movie.
    """

    def get_best_value(name: str) -> Column:
        has_value = (
            reported(name).isNotNull() if name in MEASURES else col(name).isNotNull()
        )
        return F.max(when(has_value, struct(*get_tiebreak_columns([name]))))[
            name
        ].alias(name)

    merged = movies.groupBy("id").agg(
        F.max(struct(*get_tiebreak_columns(columns))).alias("own"),
        *map(get_best_value, columns),
    )
    recovered_flags = {
        name: col(name).isNotNull() & ~equal_null(name, f"own.{name}")
        for name in columns
    }
    return merged.select(
        "id",
        *(coalesce(name, f"own.{name}").alias(name) for name in columns),
        array_join(matching_condition_names(recovered_flags), ",").alias(
            "recovered_columns"
        ),
    )


def is_complete(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a movie has a release date and a tag list. An empty list passes."""
    return col("release_date").isNotNull() & col(rules.tag_column).isNotNull()


def is_eligible(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a movie is complete and was released no later than ``rules.latest_year``."""
    return is_complete(rules) & (year("release_date") <= rules.latest_year)


def deduplicate_with_year(
    movies: DataFrame, columns: Sequence[str] = (), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return deduplicated movies with ``id``, ``release_date``, ``year``, the tag list and the given columns."""
    deduplicated = deduplicate_movies(
        movies, ["release_date", rules.tag_column, *columns]
    )
    return deduplicated.select(
        "id",
        "release_date",
        year("release_date").alias("year"),
        *deduplicated.columns[2:],
    )


def get_eligible_movies(
    movies: DataFrame, columns: Sequence[str] = (), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the eligible rows of :func:`deduplicate_with_year`. A dropped record is not replaced by a duplicate."""
    return deduplicate_with_year(movies, columns, rules).filter(is_eligible(rules))


def with_fill_statistics(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Impute the missing measures of deduplicated movies, using statistics from the eligible ones.

    Adds two structs with one field per measure: ``reported``, the values before imputation, and ``statistics``, as
    returned by :func:`~reelwright.operators.statistics.mean_filled_moments`.
    """
    measures = [name for name in rules.filled if name in movies.columns]
    prepared = zero_to_null(movies, measures).withColumn("reported", struct(*measures))
    if rules.fill_strategy != "mean":
        masked = prepared.withColumns(
            {name: when(is_eligible(rules), col(name)) for name in measures}
        )
        prepared = impute(masked, measures, rules.fill_strategy)
    with_stats = with_summary(
        prepared,
        mean_filled_moments(prepared.filter(is_eligible(rules)), measures),
        STATISTICS,
    )
    return with_stats.withColumns(
        {name: coalesce(name, f"{STATISTICS}.{name}.fill_value") for name in measures}
    )


def is_inlier(rules: Rules = DEFAULT_RULES, sigmas: Column | None = None) -> Column:
    """Check whether a row of :func:`with_fill_statistics` has no outliers. ``sigmas`` overrides ``rules.sigmas``."""
    return ~any_outlier(
        rules.screened, col(STATISTICS), rules.sigmas if sigmas is None else sigmas
    )


def impute_movies(
    movies: DataFrame, columns: Sequence[str] = (), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return imputed eligible movies before outlier removal, with the screened measures and the given columns."""
    return with_fill_statistics(
        get_eligible_movies(movies, [*columns, *rules.screened], rules), rules
    )


def clean_movies(
    movies: DataFrame,
    columns: Sequence[str] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per clean movie. ``columns`` selects the columns to include; by default, all imputed measures."""
    selected_columns = rules.filled if columns is None else [*columns, *rules.screened]
    return clean_deduplicated_movies(
        deduplicate_with_year(movies, selected_columns, rules), rules
    )


def clean_deduplicated_movies(
    movies: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Clean movies that are already deduplicated by id, which requires no shuffle."""
    eligible = movies.withColumn("year", year("release_date")).filter(
        is_eligible(rules)
    )
    return (
        with_fill_statistics(eligible, rules)
        .filter(is_inlier(rules))
        .drop("reported", STATISTICS)
    )


def explode_tags(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per movie and tag, with all movie columns and the tag's 1-based position as ``token_no``."""
    exploded = movies.select(
        "*", posexplode(split_tags(rules.tag_column)).alias("token_no", rules.tag_name)
    )
    return exploded.withColumn("token_no", col("token_no") + 1)


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return one row per movie and normalised ``genre``."""
    return movies.withColumn("genre", explode(tidy_items("genres"))).drop("genres")


def impute_measures(
    movies: DataFrame, strategy: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Impute the measures of eligible movies using ``strategy``, with the number imputed as ``filled_count``."""
    eligible = zero_to_null(
        get_eligible_movies(movies, rules.filled, rules), rules.filled
    )
    null_count = sum(col(name).isNull().cast("int") for name in rules.filled)
    return impute(
        eligible.select("id", *rules.filled, null_count.alias("filled_count")),
        rules.filled,
        strategy,
    )


def impute_amounts_from_peers(
    movies: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Impute budget and revenue of eligible movies from those with the same lead genre and decade, where possible."""
    peers = zero_to_null(
        get_eligible_movies(movies, ["genres", "budget", "revenue"], rules),
        ["budget", "revenue"],
    ).select(
        "id",
        "budget",
        "revenue",
        get(tidy_items("genres"), 0).alias("lead_genre"),
        decade_of("year").alias("decade"),
    )
    grouping_levels = {
        "genre_decade": ["lead_genre", "decade"],
        "genre": ["lead_genre"],
    }
    imputed = impute_from_peers(peers, ["budget", "revenue"], grouping_levels)
    return imputed.select("id", "budget", "budget_source", "revenue", "revenue_source")
