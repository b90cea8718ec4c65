"""Maintain tables with one row per movie, and their aggregates, from snapshots and update batches.

Updates can be late, out of order or duplicated. For each movie, the update with the greatest
``(updated_at, update_id)`` wins, regardless of arrival order.
"""

import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from reelwright.functions.dates import utc_week
from reelwright.functions.measures import sum_or_zero
from reelwright.operators.conform import require_non_null
from reelwright.operators.dedup import deduplicate_by_max
from reelwright.plans.cleaning import explode_genres, deduplicate_movies
from reelwright.plans.snapshots import conform_and_deduplicate
from reelwright.rules import DEFAULT_RULES, Rules
from reelwright.schema import MOVIE_COLUMNS, MOVIE_SCHEMA, UPDATE_FIELDS, UPDATE_ORDER
from reelwright.sources import folders
from reelwright.sources.keyed import KeyedTable
from reelwright.sources.scratch import materialize, new_folder, short_lived

logger = logging.getLogger(__name__)


class MergedSnapshots:
    """A persisted table holding each movie's row from the last snapshot that contained it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        # A snapshot is as large as the table, so compact often enough that readers never merge more than one.
        self.table = KeyedTable(spark, folder, ["id"], MOVIE_SCHEMA, fold_every=2)

    def merge(self, snapshot: DataFrame) -> None:
        """Upsert the snapshot's movies into the table. Idempotent."""
        require_non_null(snapshot, MOVIE_SCHEMA)
        self.table.upsert(conform_and_deduplicate(snapshot))
        logger.info("Merged a snapshot into %s", self.table.folder)

    def read(self) -> DataFrame:
        """Return one row per movie across all snapshots merged so far."""
        return self.table.read()


def weekly_batches(updates: DataFrame) -> Iterator[DataFrame]:
    """Yield updates batched by UTC week of arrival, oldest first. The feed is scanned once, not once per week."""
    spark = updates.sparkSession
    folder = new_folder(spark, "weeks")
    updates.withColumn("week", unix_date(utc_week("received_at"))).write.partitionBy(
        "week"
    ).parquet(folder)
    partitions = [
        name
        for name in folders.list_child_names(spark, folder)
        if name.startswith("week=")
    ]
    for partition in sorted(
        partitions, key=lambda name: int(name.removeprefix("week="))
    ):
        yield spark.read.schema(updates.schema).parquet(f"{folder}/{partition}")


class LiveCatalog:
    """A persisted table with the latest state of each movie.

    Each row stores its version, ``(updated_at, update_id)``, and deleted movies are kept as tombstones, so a
    late-arriving older update can neither overwrite a row nor restore a deleted one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[str] = MOVIE_COLUMNS[1:],
    ) -> None:
        self.columns = list(columns)
        schema = StructType(
            [*(MOVIE_SCHEMA[name] for name in ("id", *columns)), *UPDATE_FIELDS]
        )
        self.table = KeyedTable(spark, folder, ["id"], schema)

    def starting_rows(self, movies: DataFrame) -> DataFrame:
        """Return the deduplicated rows of a warehouse table with a null version, so any update supersedes them."""
        null_version = {
            name: lit(None).cast(UPDATE_FIELDS[name].dataType) for name in UPDATE_ORDER
        }
        return deduplicate_movies(movies, self.columns).withColumns(
            null_version | {"is_removed": lit(False)}
        )

    def start_from(self, movies: DataFrame) -> None:
        """Initialize the table from a warehouse table. No-op if already initialized."""
        if not self.table.version:
            self.table.upsert(self.starting_rows(movies))

    def latest(self, updates: DataFrame) -> DataFrame:
        """Return the latest update per movie in a batch or stream, projected to the table's columns."""
        return deduplicate_by_max(
            updates.select(*self.table.schema.names), ["id"], UPDATE_ORDER
        )

    def apply(self, updates: DataFrame) -> None:
        """Upsert a batch of updates, reading only the ids and versions of the stored rows. Idempotent."""
        row_version = struct(*UPDATE_ORDER)
        versioned_rows = self.table.look_up(updates).filter(
            col("update_id").isNotNull()
        )
        stored_versions = versioned_rows.select(
            col("id").alias("stored_id"), row_version.alias("stored")
        )
        is_superseded = (col("id") == col("stored_id")) & (row_version <= col("stored"))
        self.table.upsert(
            self.latest(updates).join(stored_versions, is_superseded, "left_anti")
        )
        logger.info("Applied a batch of updates to %s", self.table.folder)

    def changes(self, updates: DataFrame) -> DataFrame:
        """Return the ``before`` row (null for inserts) and ``after`` row of each movie the batch would change."""
        row = struct(*dict.fromkeys([*UPDATE_ORDER, *self.table.schema.names]))
        existing_rows = self.table.look_up(updates)
        candidates = existing_rows.select("id", row.alias("before")).unionByName(
            updates.select("id", row.alias("after")), allowMissingColumns=True
        )
        return (
            candidates.groupBy("id")
            .agg(F.max("before").alias("before"), F.max("after").alias("after"))
            .filter(col("before").isNull() | (col("after") > col("before")))
            .drop("id")
        )

    def read(self) -> DataFrame:
        """Return the non-deleted movies with the ``update_id`` and ``updated_at`` of their latest update, if any."""
        return self.table.read().filter(~col("is_removed")).drop("is_removed")


class LiveGenreTrend:
    """A persisted aggregate by release year and genre, maintained incrementally from updates.

    Each batch retracts the old rows of changed movies from the sums and adds their new rows. The sums are written under
    the catalog's next version before the catalog commits the batch, so both advance atomically.
    """

    _MOVIE_COLUMNS = ("release_date", "genres", "revenue", "vote_average")
    input_columns = ("id", *_MOVIE_COLUMNS, *UPDATE_FIELDS.names)
    # Ratings are summed as decimals so that retractions leave no rounding error. Rare out-of-range ratings, such as
    # infinity, are counted per value in ``outsize_rating``.
    _SCHEMA = (
        "year int, genre string, outsize_rating double, "
        "movie_count long, rating_count long, rating_sum decimal(38,18), total_revenue long"
    )

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.rules = rules
        self.catalog = LiveCatalog(spark, f"{folder}/movies", self._MOVIE_COLUMNS)

    def start_from(self, movies: DataFrame) -> None:
        """Initialize the aggregate from a warehouse table. No-op if already initialized."""
        if not self.catalog.table.version:
            with short_lived(self.spark):
                initial_rows = materialize(self.catalog.starting_rows(movies))
                self._advance(initial_rows, initial_rows.withColumn("sign", lit(1)))

    def apply(self, updates: DataFrame) -> None:
        """Apply a batch of updates to the aggregate. Idempotent."""
        with short_lived(self.spark):
            changes = materialize(self.catalog.changes(updates))
            rows_by_sign = create_map(lit(-1), "before", lit(1), "after")
            signed_movies = changes.select(
                explode(rows_by_sign).alias("sign", "movie")
            ).select("sign", "movie.*")
            self._advance(changes.select("after.*"), signed_movies)
        logger.info("Applied a batch of updates to %s", self.folder)

    def read(self) -> DataFrame:
        """Return ``movie_count``, mean reported rating and ``total_revenue`` per non-empty trend year and genre."""
        rating_sum = F.sum("rating_sum").cast("double") + sum_or_zero(
            col("outsize_rating") * col("movie_count")
        )
        return (
            self._sums()
            .groupBy("year", "genre")
            .agg(
                F.sum("movie_count").alias("movie_count"),
                try_divide(rating_sum, F.sum("rating_count")).alias("average_rating"),
                F.sum("total_revenue").alias("total_revenue"),
            )
        )

    def _sums(self) -> DataFrame:
        if version := self.catalog.table.version:
            return self.spark.read.schema(self._SCHEMA).parquet(
                f"{self.folder}/sums/{version}"
            )
        return self.spark.createDataFrame([], self._SCHEMA).limit(0)

    def _advance(self, changes: DataFrame, signed_movies: DataFrame) -> None:
        sign, year = col("sign"), F.year("release_date")
        rating = coalesce("vote_average", lit(0.0))
        decimal_rating = (sign * rating).try_cast("decimal(24,18)")
        is_included = ~col("is_removed") & year.between(
            self.rules.first_trend_year, self.rules.latest_year
        )
        deltas = explode_genres(signed_movies.filter(is_included)).select(
            year.alias("year"),
            "genre",
            when(decimal_rating.isNull(), rating).alias("outsize_rating"),
            sign.alias("movie_count"),
            when(rating != 0, sign).alias("rating_count"),
            decimal_rating.alias("rating_sum"),
            (sign * col("revenue")).alias("total_revenue"),
        )
        keys = deltas.columns[:3]
        metrics = deltas.columns[3:]
        sums = (
            self._sums()
            .unionByName(deltas)
            .groupBy(*keys)
            .agg(*(sum_or_zero(name).alias(name) for name in metrics))
        )
        output_path = f"{self.folder}/sums/{self.catalog.table.version + 1}"
        folders.move_to_archive(self.spark, output_path, f"{self.folder}/abandoned")
        sums.filter(col("movie_count") > 0).write.parquet(output_path)
        self.catalog.table.upsert(changes)
