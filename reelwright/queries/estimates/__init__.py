"""Low-cost approximate aggregates and samples for charts."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.plans import estimates
from reelwright.sources.tables import read_table


def approx_genre_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of budget, revenue, runtime and rating per genre.

    One row per genre, ``measure`` and ``percent_point``. Each ``estimate`` is a reported value of an eligible movie,
    with a rank error of at most 0.05%.
    """
    return estimates.genre_quantiles(read_table(spark, data_dir, "movie"))


def approx_distinct_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct movie count per genre and year directly from the appended loads.

    Rows with a null year are totals across all years. ``row_count`` is exact, and ``approx_movies`` has a standard
    error of about 0.6%.
    """
    return estimates.distinct_movies(read_table(spark, data_dir, "movie"))


def approx_frequent_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 production companies by movie count.

    All deduplicated movies are included. ``approx_movies`` is exact, and ``total_credits`` is the number of
    movie-company pairs.
    """
    return estimates.frequent_companies(read_table(spark, data_dir, "movie"))


def genre_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of 200 movies per genre for scatter plots of budget against revenue.

    Only financed movies are sampled. ``weight`` is the number of the genre's movies that each sampled row represents.
    """
    return estimates.scatter_sample(read_table(spark, data_dir, "movie"))


def roi_confidence_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled ROI per genre with a 90% bootstrap confidence interval, to separate real differences from noise.

    ``roi_low`` and ``roi_high`` bound the ROI on the total budget of the financed movies. The interval is too narrow
    for very small samples.
    """
    return estimates.return_confidence(read_table(spark, data_dir, "movie"))
