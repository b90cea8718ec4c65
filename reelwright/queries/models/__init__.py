"""Queries that fit models and return their predictions."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.models import (
    box_office,
    elasticity,
    forecast,
    ratings,
    segments,
    themes,
)
from reelwright.sources.tables import read_table


def predict_missing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each movie's revenue from its other attributes, to improve on global mean imputation.

    Returns one row per eligible movie. For movies with positive revenue, ``role`` is ``train`` if released before 2018
    and ``test`` otherwise. The model is fitted on the ``train`` rows only.
    """
    return box_office.predict_revenue(read_table(spark, data_dir, "movie"))


def predict_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a movie's revenue exceeds its budget, using pre-release features.

    Returns one row per financed movie. The model is fitted only on movies released before 2018, whose ``role`` is
    ``train``.
    """
    return box_office.predict_profitability(read_table(spark, data_dir, "movie"))


def overview_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cross-genre story themes and report their movie count, rating and revenue per release year.

    Returns one row per ``theme`` and year for eligible movies with an overview. ``keywords`` describes the theme, and
    unassigned overviews have a null theme. ``top_genre_share`` measures how concentrated a theme is in one primary
    genre. A ``strength`` of about 2 or less means the theme may be noise.
    """
    return themes.theme_trend(
        themes.assign_themes(read_table(spark, data_dir, "movie"))
    )


def genre_rating_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's effect on ratings, controlling for co-occurring genres.

    The rating of each rated, eligible movie is modelled as ``baseline`` plus the ``effect`` of each of its genres. A
    ridge penalty shrinks the effects of rare genres.
    """
    return ratings.genre_effects(read_table(spark, data_dir, "movie"))


def robust_budget_revenue_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust regression of revenue on budget per genre, limiting the influence of outliers and data entry errors.

    The fit is log-log, so ``slope`` is the elasticity: the percent change in revenue per percent change in budget. A
    genre needs at least ten movies with both amounts and two distinct budgets.
    """
    return elasticity.robust_budget_lines(read_table(spark, data_dir, "movie"))


def movie_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster movies into market segments by budget, revenue, audience size and rating.

    Returns one row per deduplicated movie that reports all four. ``distance`` is measured from the segment's centroid
    in standard deviations and indicates how typical the movie is.
    """
    return segments.market_segments(read_table(spark, data_dir, "movie"))


def forecast_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each genre's yearly movie count, with a backtest on the last three observed years.

    Returns one row per tag and year from 2021 to 2026. The model is fitted on the published trend through 2020.
    ``actual_count`` is null after 2023.
    """
    return forecast.forecast_counts(read_table(spark, data_dir, "movie"))
