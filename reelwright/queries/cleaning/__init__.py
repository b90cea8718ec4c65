"""Movie table cleaning, with alternative imputation and outlier detection strategies."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.plans import cleaning, screening
from reelwright.schema import MOVIE_COLUMNS
from reelwright.sources.tables import read_table


def dedup_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically deduplicate the appended loads, keeping one full row per movie.

    The row with the most votes is kept. Ties are broken by the greatest release date, genres, budget, revenue, rating,
    runtime and popularity, then by the remaining columns in table order. Nulls sort last.
    """
    return cleaning.deduplicate_movies(read_table(spark, data_dir, "movie")).select(
        *MOVIE_COLUMNS
    )


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, drop incomplete and future movies, impute missing measures with means and remove outliers.

    One row per clean movie. Means are truncated for integer columns. The outlier bounds for budget, revenue and votes
    are all computed from the same imputed data in a single pass.
    """
    return cleaning.clean_movies(read_table(spark, data_dir, "movie"))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures with exact medians, which are less sensitive to long tails than means.

    One row per eligible movie; outliers are kept. For an even count, the median is the mean of the two middle values,
    truncated for integer columns.
    """
    return cleaning.impute_measures(
        read_table(spark, data_dir, "movie"), "median"
    ).drop("filled_count")


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures with approximate medians, which avoid a sort.

    Each imputed value is a reported value within 0.01% of the median by rank. ``filled_count`` is how many of the
    movie's five measures were missing.
    """
    return cleaning.impute_measures(
        read_table(spark, data_dir, "movie"), "approx_median"
    )


def impute_by_peer_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing budgets and revenues from movies with the same primary genre and decade.

    The primary genre is the first listed. If no peer reports the amount, fall back to the genre mean, then to the mean
    of all eligible movies. The ``_source`` columns record which was used: ``reported``, ``genre_decade``, ``genre`` or
    ``all``.
    """
    return cleaning.impute_amounts_from_peers(read_table(spark, data_dir, "movie"))


def sigma_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the genre summary with outlier thresholds of two, three and four standard deviations.

    One row per threshold (``sigmas``) and tag. The three-sigma rows match the published summary.
    """
    return screening.sigma_sensitivity(read_table(spark, data_dir, "movie"))


def iterative_sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three-sigma filter up to ten times and report which iteration removes each movie.

    One row per eligible movie; ``removed_in_round`` is null for retained movies. Values are imputed once, and the
    bounds are recomputed from the remaining movies in each iteration.
    """
    return screening.flag_outliers_iteratively(read_table(spark, data_dir, "movie"))


def outliers_within_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find budgets, revenues and vote counts more than three standard deviations from their genre's mean.

    One row per outlier, identified by eligible movie, genre and ``measure``. Only reported values are considered.
    """
    return screening.outliers_within_genre(read_table(spark, data_dir, "movie"))


def consolidate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicates into one row per movie, filling the retained row's missing values from the other rows.

    Each value comes from the first row that has one, in deduplication order. ``recovered_columns`` is a comma-separated
    list of the columns filled this way.
    """
    return cleaning.coalesce_duplicates(read_table(spark, data_dir, "movie"))
