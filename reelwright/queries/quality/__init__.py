"""Data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.plans import listings, quality
from reelwright.sources.tables import read_table


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values in each column that type coercion defaults, truncates or preserves.

    Returns one row per typed column. Each value falls in the first matching category (missing, unreadable, truncated,
    zero, kept), so the counts in each row sum to the extract's row count.
    """
    return quality.count_coercion_outcomes(read_table(spark, data_dir, "movie_extract"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the movie table: null, blank and distinct counts, and min/max values.

    All loaded rows are included, and distinct counts are exact. A blank is 0 or a string of only spaces. Numeric
    columns report min and max; string columns report the maximum length.
    """
    return quality.profile_columns(read_table(spark, data_dir, "movie"))


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded movies with invalid values that type coercion and cleaning do not catch.

    Returns one row per id and violated rule: a negative budget, revenue or runtime, a rating outside 0 to 10, or a
    rating without votes. ``row_count`` is the number of loaded rows for that id that violate the rule.
    """
    return quality.implausible_values(read_table(spark, data_dir, "movie"))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with conflicting duplicates, where the record kept by deduplication can affect the summaries.

    ``version_count`` is the number of distinct rows. ``eligibility_differs`` flags ids where the choice of record
    determines whether the movie is included in the analysis.
    """
    return quality.duplicate_conflicts(read_table(spark, data_dir, "movie"))


def cleaning_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputation values, moments and outlier bounds used in cleaning.

    Returns one row per imputed measure. ``known_`` statistics describe the reported values, and ``filled_`` moments
    describe the column after imputation. Runtime and rating are not checked for outliers and have no bounds.
    """
    return quality.cleaning_statistics(read_table(spark, data_dir, "movie"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage of the analysis job.

    The first five stages count table rows, from all loaded rows down to the clean movies. The last three count
    movie-tag pairs: all pairs, those in the yearly trend, and those in the average ROI.
    """
    return quality.cleaning_funnel(read_table(spark, data_dir, "movie"))


def rejected_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every movie removed by cleaning, with its rejection reason.

    ``reason`` is the first that applies: no release date, no genres, released after the cutoff, or an outlier in
    budget, revenue or votes. The rejected and clean movies together cover all ids.
    """
    return quality.rejected_movies(read_table(spark, data_dir, "movie"))


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of imputation on each genre's published revenue, rating and ROI.

    Returns one row per tag, with the number of imputed values, each published metric and its ``reported_`` counterpart.
    """
    return quality.imputation_impact(read_table(spark, data_dir, "movie"))


def similar_title_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate listings: movies with the same release date and titles within edit distance 2.

    Returns one row per deduplicated movie that has a match, with the closest as ``match_id``; ties go to the smaller
    id. Titles are compared in lowercase and must have at least eight characters. The search is exact.
    """
    return listings.similar_titles(read_table(spark, data_dir, "movie"))


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that refer to the same movie, matching transitively on external id or on title and date.

    Returns one row per id. ``group_id`` is the smallest id in the connected component, or the id itself if unmatched.
    """
    return listings.listing_groups(read_table(spark, data_dir, "movie"))


def relisting_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much movies listed under multiple ids inflate each genre's count and revenue.

    The ``listing_`` and ``listed_`` metrics count every eligible id. The ``movie_`` metrics count each group from
    ``duplicate_listing_groups`` once.
    """
    return listings.relisting_impact(read_table(spark, data_dir, "movie"))
