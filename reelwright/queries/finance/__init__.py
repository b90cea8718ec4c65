"""Budget, revenue and ROI analysis by genre, country and production company."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.plans import finance, producers
from reelwright.sources.tables import read_table


def budget_revenue_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of revenue on budget per genre and compute their correlation.

    One row per tag, based on clean movies including imputed values. The least-squares fit is null unless budgets vary,
    and the correlation is null unless both budget and revenue vary.
    """
    return finance.budget_revenue_line(read_table(spark, data_dir, "movie"))


def roi_spread_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reported ROI per genre with exact quartiles, pooled ROI and the share of profitable movies.

    All financed movies are included, even outliers. ``pooled_roi`` is the ROI on the total budget.
    """
    return finance.return_spread(read_table(spark, data_dir, "movie"))


def roi_by_budget_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROI per genre and catalog-wide budget decile.

    Financed movies are bucketed into deciles from 1 (lowest budgets) to 10, and equal budgets share a decile.
    ``average_ROI`` excludes values outside the range -2 to 20.
    """
    return finance.returns_by_budget_decile(read_table(spark, data_dir, "movie"))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each genre's revenue is in its highest-grossing movies.

    Uses eligible movies with positive revenue to compute the Gini coefficient, the revenue share of the top 1%, and the
    minimum number of movies that account for half of the revenue.
    """
    return finance.revenue_concentration(read_table(spark, data_dir, "movie"))


def top_movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies by revenue for each genre and release year.

    Eligible movies with positive revenue are ranked from 1, with ties broken by ascending id. Outliers are kept.
    """
    return finance.top_earners(read_table(spark, data_dir, "movie"))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between budget, revenue, runtime, votes, rating and popularity.

    One row per pair of measures, based on the eligible movies that report both. Ranks are exact, and ties get their
    average rank.
    """
    return finance.measure_correlations(read_table(spark, data_dir, "movie"))


def country_genre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the genre mix and revenue of each production country.

    One row per country and genre, based on eligible movies. A movie counts in full toward each of its countries and
    genres, so a country's shares can sum to more than 1.
    """
    return producers.country_genre_mix(read_table(spark, data_dir, "movie"))


def company_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the movie count, ratings, revenue and main genre of each production company.

    Eligible movies count in full toward each of their companies. ``main_genre`` is the company's most frequent genre,
    with ties broken by ascending name.
    """
    return producers.company_performance(read_table(spark, data_dir, "movie"))


def company_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank production companies by centrality in the co-production graph.

    One row per company with at least one co-production. ``influence`` is its PageRank, with edges weighted by the
    number of shared movies. The scores sum to 1, and each is within 0.8% of the exact value.
    """
    return producers.company_influence(read_table(spark, data_dir, "movie"))


def company_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether a company's past profitability, as of each release date, predicts that of its new movies.

    One row per ``experience`` bucket (starting at 0, 1, 10 or 100 prior financed movies) and ``record`` (``good`` if
    most of those were profitable). A movie counts as one credit for each of its companies.
    """
    return producers.track_records(read_table(spark, data_dir, "movie"))
