"""Queries that replay a stored table in batches through the streaming jobs, restarting the job for each batch."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.sources.landing import unescape_file_name, land_files
from reelwright.sources.scratch import new_folder
from reelwright.sources.tables import read_table
from reelwright.sources.warehouse import Warehouse
from reelwright.streaming.ingest import LandingIngest
from reelwright.streaming.replay import (
    split_into_batches,
    split_by_arrival,
    drain,
    replay,
)
from reelwright.streaming.tables import (
    CurrentMovies,
    DailyGenrePopularity,
    GenreDistribution,
    TrendingMovies,
)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as they arrive in a landing directory, exactly once across restarts.

    Returns the same rows as ``ingest_movies``, with an added ``file_name`` column.
    """
    job = LandingIngest(Warehouse.temporary(spark), new_folder(spark, "progress"))
    landing_dir = new_folder(spark, "landing")
    for batch_df in split_into_batches(read_table(spark, data_dir, "extract_files")):
        land_files(batch_df, landing_dir)
        drain(job.follow(landing_dir))
    return job.read().withColumn("file_name", unescape_file_name("file_name"))


def stream_genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the published genre summary as loads are appended to the movie table, across restarts.

    The final result matches ``genre_distribution``: a later record for an id can remove that movie from its genres, and
    shifts the imputation values and outlier bounds for all movies.
    """
    job = GenreDistribution(Warehouse.temporary(spark), new_folder(spark, "stream"))
    replay(
        split_into_batches(
            read_table(spark, data_dir, "movie").select(*job.input_columns)
        ),
        job.follow,
    )
    return job.read()


def stream_current_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest state of each updated movie from a stream of upserts and deletes, across restarts.

    Returns one row per movie whose latest update by event time is not a delete, with that update's id and timestamp.
    """
    job = CurrentMovies(spark, new_folder(spark, "stream"))
    replay(split_by_arrival(read_table(spark, data_dir, "movie_updates")), job.follow)
    return job.read()


def stream_daily_genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily genre popularity, deduplicating redelivered updates and assigning late ones to their event date.

    Returns one row per genre and UTC event date with upserts. ``late_count`` is the number of upserts that took more
    than a day to arrive.
    """
    job = DailyGenrePopularity(spark, new_folder(spark, "stream"))
    replay(
        split_by_arrival(read_table(spark, data_dir, "movie_updates")),
        job.follow,
        job.input_columns,
    )
    return job.read()


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten movies by vote gain over a seven-day sliding window.

    A window starts at every UTC midnight. A movie's ``vote_gain`` is its last vote count in the window minus its first,
    and must be positive; ties go to the smaller id.
    """
    job = TrendingMovies(spark, new_folder(spark, "stream"))
    replay(
        split_by_arrival(read_table(spark, data_dir, "movie_updates")),
        job.follow,
        job.input_columns,
    )
    return job.read()
