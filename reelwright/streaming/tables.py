"""Materialized tables maintained from a stream of loads or updates.

Each is a streaming aggregation in update mode whose changed rows are upserted into a keyed table. A micro-batch
therefore writes only the rows it changed, and retrying it after a restart is idempotent. Late data is always accepted,
so there are no watermarks and state is kept indefinitely. For a large catalog this requires the RocksDB state store,
which :func:`~reelwright.session.start_session` configures.
"""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    inline,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reelwright.functions.dates import MICROS_PER_HOUR, utc_date
from reelwright.jobs.updates import LiveCatalog
from reelwright.operators.dedup import top_per_group
from reelwright.plans.cleaning import (
    clean_deduplicated_movies,
    get_tiebreak_columns,
    explode_genres,
    deduplicate_movies,
)
from reelwright.plans.summaries import (
    SUMMARY_MEASURES,
    tag_distribution,
    yearly_totals_of_clean,
)
from reelwright.rules import DEFAULT_RULES, Rules
from reelwright.schema import MOVIE_SCHEMA, UPDATE_ORDER
from reelwright.sources.keyed import KeyedTable
from reelwright.sources.scratch import short_lived
from reelwright.sources.warehouse import TableStore

logger = logging.getLogger(__name__)


def _create_change_writer(
    agg_df: DataFrame, folder: str, apply_changes: Callable[[DataFrame], object]
) -> DataStreamWriter:
    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        apply_changes(changes_df)
        logger.info("Applied batch %d to %s", batch_id, folder)

    writer = agg_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/progress"
    )
    return writer.foreachBatch(process_batch)


class CurrentMovies:
    """Maintains the latest state of every movie in the update stream."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.catalog = LiveCatalog(spark, f"{folder}/movies")

    def follow(self, updates: DataFrame) -> DataStreamWriter:
        """Return a stream writer that upserts the latest state of each movie."""
        return _create_change_writer(
            self.catalog.latest(updates), self.folder, self.catalog.table.upsert
        )

    def read(self) -> DataFrame:
        """Return non-deleted movies with the ``update_id`` and ``updated_at`` of their latest update."""
        return self.catalog.read()


class GenreDistribution:
    """Maintains the published genre summary, overwriting it whenever a load is appended to the movie table.

    Deduplicated movies are maintained incrementally. The summary is fully recomputed each time, because one new row
    can change the imputed values and outlier bounds for all rows. This costs two scans of a narrow table and no large
    shuffle.
    """

    def __init__(
        self,
        table_store: TableStore,
        folder: str,
        table: str = "genre_distribution",
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        self.tables = table_store
        self.folder = folder
        self.table = table
        self.rules = rules
        columns = dict.fromkeys(
            ["id", "release_date", rules.tag_column, *SUMMARY_MEASURES, *rules.screened]
        )
        schema = StructType([MOVIE_SCHEMA[name] for name in columns])
        self.survivors = KeyedTable(
            table_store.spark, f"{folder}/survivors", ["id"], schema
        )
        self.input_columns = ("id", *get_tiebreak_columns(schema.names[1:]))

    def follow(self, movies: DataFrame) -> DataStreamWriter:
        """Return a stream writer that refreshes the summary from a streaming read of the movie table."""
        return _create_change_writer(
            deduplicate_movies(movies, self.survivors.schema.names[1:]),
            self.folder,
            self._refresh,
        )

    def read(self) -> DataFrame:
        """Return the most recently published summary."""
        return self.tables.read(self.table)

    def _refresh(self, changes_df: DataFrame) -> None:
        self.survivors.upsert(changes_df)
        with short_lived(self.tables.spark):
            totals = yearly_totals_of_clean(
                clean_deduplicated_movies(self.survivors.read(), self.rules), self.rules
            )
            self.tables.replace(self.table, tag_distribution(totals, self.rules))


class DailyGenrePopularity:
    """Maintains update counts and popularity statistics per genre and UTC day.

    Redelivered updates are deduplicated, and late updates count toward their event date.
    """

    input_columns = (*UPDATE_ORDER, "received_at", "is_removed", "genres", "popularity")
    _SCHEMA = (
        "update_date date, genre string, update_count long, late_count long, "
        "average_popularity double, max_popularity double"
    )

    def __init__(
        self, spark: SparkSession, folder: str, late_after_hours: int = 24
    ) -> None:
        self.folder = folder
        self.late_after_hours = late_after_hours
        self.days = KeyedTable(
            spark,
            f"{folder}/days",
            ["update_date", "genre"],
            StructType.fromDDL(self._SCHEMA),
        )

    def follow(self, updates: DataFrame) -> DataStreamWriter:
        """Return a stream writer that upserts daily aggregates of the update stream."""
        delay_micros = unix_micros("received_at") - unix_micros("updated_at")
        edits = updates.filter(~col("is_removed")).select(
            "update_id",
            "genres",
            "popularity",
            utc_date("updated_at").alias("update_date"),
            (delay_micros > self.late_after_hours * MICROS_PER_HOUR).alias("is_late"),
        )
        daily_stats = (
            explode_genres(edits.dropDuplicates(["update_id"]))
            .groupBy("update_date", "genre")
            .agg(
                count("*").alias("update_count"),
                count_if("is_late").alias("late_count"),
                avg("popularity").alias("average_popularity"),
                F.max("popularity").alias("max_popularity"),
            )
        )
        return _create_change_writer(daily_stats, self.folder, self.days.upsert)

    def read(self) -> DataFrame:
        """Return one row per day and genre with at least one update."""
        return self.days.read()


class TrendingMovies:
    """Ranks the top movies by vote gain over sliding windows that start at each UTC midnight.

    The stream keeps each movie's first and last vote count per day rather than per window, so an update changes only
    one state row. Each micro-batch recomputes only the affected windows and reads only the days they cover.
    """

    input_columns = (*UPDATE_ORDER, "is_removed", "id", "vote_count")
    _READING = "struct<updated_at: timestamp, update_id: long, vote_count: long>"

    def __init__(
        self, spark: SparkSession, folder: str, window_days: int = 7, places: int = 10
    ) -> None:
        self.folder = folder
        self.window_days = window_days
        self.places = places
        daily_schema = StructType.fromDDL(
            f"id long, day date, first {self._READING}, last {self._READING}"
        )
        # Store each ranking as one row so an upsert replaces it entirely, even if the new ranking is shorter.
        ranking_schema = StructType.fromDDL(
            "window_start date, entries array<struct<place: int, id: long, vote_gain: long>>"
        )
        self.days = KeyedTable(spark, f"{folder}/days", ["day", "id"], daily_schema)
        self.charts = KeyedTable(
            spark, f"{folder}/charts", ["window_start"], ranking_schema
        )

    def follow(self, updates: DataFrame) -> DataStreamWriter:
        """Return a stream writer that refreshes the rankings from the update stream."""
        vote_snapshot = struct(*UPDATE_ORDER, "vote_count")
        daily_votes = (
            updates.filter(~col("is_removed") & col("vote_count").isNotNull())
            .groupBy("id", utc_date("updated_at").alias("day"))
            .agg(
                F.min(vote_snapshot).alias("first"), F.max(vote_snapshot).alias("last")
            )
        )
        return _create_change_writer(daily_votes, self.folder, self._refresh)

    def read(self) -> DataFrame:
        """Return one row per ``window_start`` and ``place``."""
        return self.charts.read().select("window_start", inline("entries"))

    def _refresh(self, changes_df: DataFrame) -> None:
        changed_days = [
            row.day
            for row in self.days.upsert(changes_df).select("day").distinct().collect()
        ]
        if not changed_days:
            return
        max_offset = self.window_days - 1
        window_starts = sorted(
            {
                day - timedelta(offset)
                for day in changed_days
                for offset in range(self.window_days)
            }
        )
        vote_gains = (
            self.days.read()
            .filter(
                col("day").between(
                    window_starts[0], window_starts[-1] + timedelta(max_offset)
                )
            )
            .withColumn("back", explode(sequence(lit(0), lit(max_offset))))
            .withColumn("window_start", date_sub("day", "back"))
            .filter(col("window_start").isin(window_starts))
            .groupBy("window_start", "id")
            .agg(
                (F.max("last")["vote_count"] - F.min("first")["vote_count"]).alias(
                    "vote_gain"
                )
            )
        )
        top_movies = top_per_group(
            vote_gains, ["window_start"], [desc("vote_gain"), "id"], self.places
        )
        entry = when(col("vote_gain") > 0, struct("place", "id", "vote_gain"))
        self.charts.upsert(
            top_movies.groupBy("window_start").agg(collect_list(entry).alias("entries"))
        )
