"""Alternative outlier filters for sensitivity analysis of the published metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from reelwright.operators.imputation import zero_to_null
from reelwright.operators.outliers import iterative_sigma_clip, find_outliers_by_group
from reelwright.plans import cleaning
from reelwright.plans.summaries import (
    SUMMARY_MEASURES,
    partial_aggregates,
    merge_partial_aggregates,
)
from reelwright.rules import DEFAULT_RULES, Rules
from reelwright.sources.scratch import materialize


def sigma_sensitivity(
    movies: DataFrame,
    thresholds: Sequence[float] = (2, 3, 4),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute summary metrics per tag at each sigma threshold, cleaning the movies only once."""
    partials = (
        cleaning.impute_movies(movies, SUMMARY_MEASURES, rules)
        .withColumn("sigmas", explode(lit(list(thresholds))))
        .filter(cleaning.is_inlier(rules, col("sigmas")))
        .groupBy("sigmas", rules.tag_column)
        .agg(*partial_aggregates())
    )
    return (
        cleaning.explode_tags(partials, rules)
        .groupBy("sigmas", rules.tag_name)
        .agg(*merge_partial_aggregates())
    )


def flag_outliers_iteratively(
    movies: DataFrame, max_passes: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag outliers in the imputed movies by iterative sigma clipping, so extreme outliers do not mask milder ones."""
    imputed = cleaning.impute_movies(movies, rules=rules).select("id", *rules.screened)
    clipped = iterative_sigma_clip(
        imputed, rules.screened, rules.sigmas, max_passes, "removed_in_round"
    )
    return clipped.drop(*rules.screened)


def outliers_within_genre(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find reported values that are outliers within their genre."""
    eligible = cleaning.get_eligible_movies(movies, ["genres", *rules.screened], rules)
    exploded = cleaning.explode_genres(zero_to_null(eligible, rules.screened)).select(
        "id", "genre", *rules.screened
    )
    return find_outliers_by_group(
        materialize(exploded), ["genre"], rules.screened, rules.sigmas
    ).drop(*rules.screened)
