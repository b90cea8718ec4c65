"""Genre trends and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.plans import combinations, reception, trends
from reelwright.sources.tables import read_table


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean popularity score per release year and genre.

    One row per tag and year, covering clean movies from all years. Popularity is never imputed, and scores of 0 are
    included.
    """
    return trends.popularity_trend(read_table(spark, data_dir, "movie"))


def genre_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled yearly trend with year-over-year growth, a moving average and each genre's yearly rank.

    Every tag in the published trend has a row for every trend year, filled with 0 where it has no movies. Growth is
    null unless the previous year's value is positive. Equal counts share a rank.
    """
    return trends.year_over_year(read_table(spark, data_dir, "movie"))


def genre_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's yearly market share, allocating movies evenly across their genres so shares sum to 1.

    A clean movie with n genres contributes 1/n of its count and revenue to each genre's ``_credit`` columns. The
    ``_share`` columns divide those by the yearly total.
    """
    return trends.market_shares(read_table(spark, data_dir, "movie"))


def genre_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up genre metrics by year, by decade and overall, with all-genre totals that count each movie once.

    ``period_type`` is ``year``, ``decade`` or ``all``, and ``period_start`` is the period's first year. Rows with a
    null genre are totals over all clean movies in the period, including those without a genre.
    """
    return trends.period_rollup(read_table(spark, data_dir, "movie"))


def release_month_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's release and revenue seasonality by calendar month.

    One row per genre and month, based on eligible movies. ``revenue_index`` is the month's mean reported revenue
    divided by the genre's overall mean.
    """
    return trends.seasonality(read_table(spark, data_dir, "movie"))


def genre_reception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings per genre and decade, including a vote-weighted mean so movies with few votes do not dominate.

    Only eligible movies with votes and a rating are included. The median is exact and unweighted.
    """
    return reception.ratings_by_decade(read_table(spark, data_dir, "movie"))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence lift, ratings and revenue for genre pairs.

    One row per pair of genres that co-occur in a clean movie, with the two names in ascending order. A ``lift`` of 1 is
    the value expected for independent genres.
    """
    return combinations.genre_pairs(read_table(spark, data_dir, "movie"))


def frequent_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent genre itemsets of any size.

    An itemset is frequent if it occurs in at least three eligible movies and in at least 0.5% of those with a genre.
    ``support`` is the share of those movies that contain it.
    """
    return combinations.frequent_genre_sets(read_table(spark, data_dir, "movie"))


def top_rated_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-rated movies per genre, shrinking ratings with few votes toward the genre mean.

    ``adjusted_rating`` is a Bayesian average: an eligible movie's rating after adding 50 votes at the genre mean.
    """
    return reception.best_rated(read_table(spark, data_dir, "movie"))


def release_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ROI by the level of competition from same-genre movies released within a week of each other.

    One row per genre and ``crowding`` level: ``quiet``, ``usual`` or ``crowded``, relative to the surrounding year.
    ``average_ROI`` is the mean over the ``roi_count`` financed movies with an in-range ROI.
    """
    return trends.release_crowding(read_table(spark, data_dir, "movie"))


def revenue_growth_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each genre's yearly revenue change into release volume, reporting rate and per-movie revenue effects.

    One row per trend year and genre. The three effects sum to ``revenue_change``, the change in reported revenue from
    the previous year.
    """
    return trends.revenue_growth_sources(read_table(spark, data_dir, "movie"))
