"""Queries for the published genre summaries and their underlying detail rows."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelwright.jobs import publishing
from reelwright.operators.conform import conform_to_schema
from reelwright.plans import summaries
from reelwright.rules import Rules
from reelwright.schema import MOVIE_SCHEMA, MOVIE_TABLE
from reelwright.sources.scratch import materialize
from reelwright.sources.tables import read_table, table_path
from reelwright.sources.warehouse import Warehouse


def _publish_and_read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    publishing.publish_summary(
        warehouse, read_table(spark, data_dir, "movie"), table_name
    )
    return warehouse.read(table_name)


def genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the movie count, average rating and total revenue per genre.

    Returns one row per tag of the clean movies. A movie counts in full for every tag occurrence, so the rows do not sum
    to the catalog totals. Ratings are not weighted by votes.
    """
    return _publish_and_read(spark, data_dir, "genre_distribution")


def time_trend_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the movie count, average rating and total revenue per genre and year from 2000 to 2023.

    Returns one row per release year and tag with at least one clean movie. Older movies still contribute to the
    imputation values and outlier bounds.
    """
    return _publish_and_read(spark, data_dir, "time_trend_analysis")


def average_roi_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the average return on investment (ROI) per genre, excluding extreme values.

    A clean movie's ROI is (revenue - budget) / budget, computed after imputation. Values from -2 to 20 are averaged per
    tag; tags with no values in that range are omitted.
    """
    return _publish_and_read(spark, data_dir, "average_roi_by_genre")


def analyze_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job on the movie table and return the union of the three published tables.

    The movies are scanned and cleaned once for all three. ``table_name`` identifies each row's source table, and
    columns missing from that table are null.
    """
    warehouse = Warehouse.temporary(spark)
    warehouse.ensure_table(
        MOVIE_TABLE, MOVIE_SCHEMA, location=table_path(data_dir, "movie")
    )
    publishing.analyze(warehouse)
    return summaries.stack_summaries(publishing.read_summaries(warehouse))


def republish_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a publish failure after the first table, and return what readers see before and after the restart.

    The second release includes the snapshot. When ``moment`` is ``stopped``, readers must still see all three tables
    from the first release; when it is ``restarted``, they must see all three from the second.
    """
    warehouse = Warehouse.temporary(spark)
    movies_df = read_table(spark, data_dir, "movie")
    combined_df = movies_df.unionByName(
        conform_to_schema(read_table(spark, data_dir, "movie_snapshot"), MOVIE_SCHEMA)
    )

    def read_published_summaries(stage: str) -> DataFrame:
        published_df = summaries.stack_summaries(publishing.read_summaries(warehouse))
        return published_df.select(lit(stage).alias("moment"), "*")

    def fail_after_write(table_name: str, row_count: int) -> None:
        raise InterruptedError(
            f"stopped after writing {row_count} rows of {table_name}"
        )

    publishing.ReleasePublisher(warehouse).publish(summaries.summarize(movies_df))
    with suppress(InterruptedError):
        publishing.ReleasePublisher(warehouse).publish(
            summaries.summarize(combined_df), audit=fail_after_write
        )
    after_failure_df = materialize(read_published_summaries("stopped"))
    publishing.ReleasePublisher(warehouse).publish(summaries.summarize(combined_df))
    return after_failure_df.union(read_published_summaries("restarted"))


def movie_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail rows underlying every summary, one per clean movie and genre token.

    ``token_no`` is the tag's 1-based position in the movie's list. The measures include imputed values.
    """
    pairs_df = summaries.tagged_movies(read_table(spark, data_dir, "movie"))
    return pairs_df.select(
        "id", "token_no", "genre", "year", "budget", "revenue", "vote_average"
    )


def movie_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail rows underlying the average ROI per genre.

    There is one row per clean movie and tag with an ``ROI`` in the plausible range of -2 to 20.
    """
    return summaries.plausible_returns(read_table(spark, data_dir, "movie"))


def tidy_genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the genre summary on normalized genres, so extra spaces, empty items and duplicates do not distort it.

    Returns one row per genre of the clean movies. Each movie counts at most once per genre.
    """
    return summaries.normalized_genre_distribution(read_table(spark, data_dir, "movie"))


def spoken_language_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly trend by spoken language instead of by genre.

    Cleaning requires a language list instead of a genre list, and computes its statistics on the movies that have one.
    """
    rules = Rules(tag_column="spoken_languages", tag_name="spoken_language")
    return summaries.tag_trend(
        summaries.yearly_totals(read_table(spark, data_dir, "movie"), rules), rules
    )
