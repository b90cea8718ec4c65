"""The three published summaries: movie count, rating and revenue per tag, the same per year, and ROI per tag."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide

from reelwright.functions.measures import return_on_investment, null_outside_range
from reelwright.plans.cleaning import clean_movies, explode_genres, explode_tags
from reelwright.rules import DEFAULT_RULES, Rules
from reelwright.sources.scratch import materialize

SUMMARY_MEASURES = ("budget", "revenue", "vote_average")


def summary_aggregates() -> list[Column]:
    """Return aggregate expressions for ``movie_count``, the unweighted ``average_rating`` and ``total_revenue``."""
    return [
        count("*").alias("movie_count"),
        avg("vote_average").alias("average_rating"),
        F.sum("revenue").alias("total_revenue"),
    ]


def partial_aggregates() -> list[Column]:
    """Return additive aggregates that :func:`merge_partial_aggregates` rolls up into the summary metrics."""
    return [
        count("*").alias("movie_count"),
        F.sum("vote_average").alias("rating_sum"),
        count("vote_average").alias("rating_count"),
        F.sum("revenue").alias("total_revenue"),
    ]


def merge_partial_aggregates() -> list[Column]:
    """Return aggregate expressions that merge :func:`partial_aggregates` into a group's summary metrics."""
    return [
        F.sum("movie_count").alias("movie_count"),
        try_divide(F.sum("rating_sum"), F.sum("rating_count")).alias("average_rating"),
        F.sum("total_revenue").alias("total_revenue"),
    ]


def tagged_movies(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the detail rows underlying every summary, one per clean movie and tag."""
    return explode_tags(clean_movies(movies, SUMMARY_MEASURES, rules), rules)


def tagged_returns(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the ``ROI`` per clean movie and tag, including extreme values."""
    movie_tags = tagged_movies(movies, rules)
    return movie_tags.select(
        "id", rules.tag_name, "budget", "revenue", return_on_investment().alias("ROI")
    )


def plausible_returns(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter :func:`tagged_returns` to the ROI range used for the average. Other rows are dropped, not clamped."""
    return tagged_returns(movies, rules).filter(col("ROI").between(*rules.roi_range))


def yearly_totals(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the partial aggregates by release year and tag that every summary rolls up.

    The result may have multiple rows per year and tag.
    """
    return yearly_totals_of_clean(clean_movies(movies, SUMMARY_MEASURES, rules), rules)


def yearly_totals_of_clean(
    cleaned: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute :func:`yearly_totals` for movies that have already been cleaned.

    Movies are pre-aggregated by tag list, so each distinct list is exploded once per year instead of once per movie.
    """
    roi = null_outside_range(return_on_investment(), rules.roi_range)
    per_tag_list = cleaned.groupBy("year", rules.tag_column).agg(
        *partial_aggregates(),
        F.sum(roi).alias("roi_sum"),
        count(roi).alias("roi_count")
    )
    return explode_tags(per_tag_list, rules).drop(rules.tag_column, "token_no")


def mean_return() -> Column:
    """Return the ``average_ROI`` aggregate over :func:`yearly_totals`, the mean of the in-range ROI values."""
    return try_divide(F.sum("roi_sum"), F.sum("roi_count")).alias("average_ROI")


def tag_distribution(totals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Roll up :func:`yearly_totals` into summary metrics per tag across all years."""
    return totals.groupBy(rules.tag_name).agg(*merge_partial_aggregates())


def tag_trend(totals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Roll up :func:`yearly_totals` into summary metrics per trend year and tag."""
    recent = totals.filter(
        col("year").between(rules.first_trend_year, rules.latest_year)
    )
    return recent.groupBy("year", rules.tag_name).agg(*merge_partial_aggregates())


def tag_returns(totals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Roll up :func:`yearly_totals` into the mean in-range ROI per tag, omitting tags with no in-range values."""
    return (
        totals.filter(col("roi_count") > 0).groupBy(rules.tag_name).agg(mean_return())
    )


def normalized_genre_distribution(
    movies: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute summary metrics per normalized genre, counting each clean movie at most once per genre."""
    cleaned = clean_movies(movies, ["genres", *SUMMARY_MEASURES], rules)
    return explode_genres(cleaned).groupBy("genre").agg(*summary_aggregates())


# Maps each published table name to its rollup function, in write order.
SUMMARY_TABLES = {
    "average_roi_by_genre": tag_returns,
    "genre_distribution": tag_distribution,
    "time_trend_analysis": tag_trend,
}


def summarize(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """Build all published tables, keyed by name, scanning and cleaning the movies only once."""
    totals = materialize(yearly_totals(movies, rules))
    return {name: roll_up(totals, rules) for name, roll_up in SUMMARY_TABLES.items()}


def stack_summaries(
    tables: dict[str, DataFrame], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Union the published tables, adding a leading ``table_name`` column and filling missing columns with null."""
    labeled = (df.withColumn("table_name", lit(name)) for name, df in tables.items())
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled
    )
    metric_columns = ("movie_count", "average_rating", "total_revenue", "average_ROI")
    return unioned.select("table_name", "year", rules.tag_name, *metric_columns)
