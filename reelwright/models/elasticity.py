"""Estimate the elasticity of revenue with respect to budget for each genre."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    log,
    regr_intercept,
    regr_slope,
)

from reelwright.functions.measures import has_multiple_values
from reelwright.operators.robust_lines import fit_huber_lines
from reelwright.plans.cleaning import explode_genres
from reelwright.plans.finance import get_movies_with_financials
from reelwright.rules import DEFAULT_RULES, Rules
from reelwright.sources.scratch import materialize


def robust_budget_lines(
    movies: DataFrame, min_movies: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fit a Huber regression of log revenue on log budget per genre with enough movies and multiple distinct budgets."""
    movies_with_revenue = get_movies_with_financials(movies, rules=rules).filter(
        col("revenue") > 0
    )
    points = materialize(
        explode_genres(movies_with_revenue).select(
            "genre", "budget", log("budget").alias("x"), log("revenue").alias("y")
        )
    )
    ols_fits = points.groupBy("genre").agg(
        ((count("*") >= min_movies) & has_multiple_values("budget")).alias("can_fit"),
        avg("x").alias("centre"),
        coalesce(regr_slope("y", "x"), lit(0.0)).alias("slope"),
        coalesce(regr_intercept("y", "x"), avg("y")).alias("intercept"),
    )
    huber_fits = fit_huber_lines(
        points.drop("budget"), ols_fits.filter("can_fit"), ["genre"]
    )
    return huber_fits.withColumnRenamed("row_count", "movie_count")
