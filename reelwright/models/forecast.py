"""Forecast yearly movie counts per genre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    lit,
    log1p,
    map_from_entries,
    regr_slope,
    sequence,
    struct,
    try_element_at,
    when,
)

from reelwright.operators.statistics import with_summary
from reelwright.plans.trends import gap_filled_trend
from reelwright.rules import DEFAULT_RULES, Rules
from reelwright.sources.scratch import materialize

# Per-year exponential decay of the weights used to estimate a genre's current level.
_DISCOUNT = 0.7
# Per-year damping factor applied to the growth rate over the forecast horizon.
_DAMPING = 0.95


def forecast_counts(
    movies: DataFrame,
    holdout_years: int = 3,
    horizon: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Forecast each tag's ``movie_count`` for the last ``holdout_years`` trend years and ``horizon`` future years.

    The model is fitted on earlier years only, so the holdout years serve as a backtest and include ``actual_count``.
    Per-genre counts are too noisy to estimate separate growth rates, so the log-linear growth rate of the total is
    applied to each genre's recent level.
    """
    cutoff_year = rules.latest_year - holdout_years
    trend_df = materialize(gap_filled_trend(movies, rules))
    age = cutoff_year - col("year")
    totals_df = (
        trend_df.filter(age >= 0)
        .groupBy("year")
        .agg(F.sum("movie_count").alias("total"))
    )
    growth_df = totals_df.agg(
        coalesce(regr_slope(log1p("total"), "year"), lit(0.0)).alias("rate")
    )

    rate = col("growth.rate")
    weight = when(age >= 0, F.pow(lit(_DISCOUNT), age))
    levels_df = (
        with_summary(trend_df, growth_df, "growth")
        .groupBy(rules.tag_name, "growth")
        .agg(
            (
                F.sum(weight * col("movie_count")) / F.sum(weight * exp(-rate * age))
            ).alias("level"),
            map_from_entries(
                collect_list(when(age < 0, struct("year", "movie_count")))
            ).alias("actual"),
        )
        .filter(col("level") > 0)
    )
    damped_years = _DAMPING * (1 - F.pow(lit(_DAMPING), -age)) / (1 - _DAMPING)
    forecast_years = sequence(lit(cutoff_year + 1), lit(rules.latest_year + horizon))
    return levels_df.withColumn("year", explode(forecast_years)).select(
        rules.tag_name,
        "year",
        try_element_at("actual", "year").alias("actual_count"),
        (col("level") * exp(rate * damped_years)).alias("forecast_count"),
    )
