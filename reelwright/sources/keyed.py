"""A merge-on-read Parquet table with one row per key that supports batch upserts without a full rewrite for each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from reelwright.operators.dedup import top_per_group
from reelwright.session import Limit
from reelwright.sources import folders

VERSION = "stored_version"
# Parquet keeps min/max statistics for each page, so a single-key lookup reads this many rows per file.
_PAGE_ROWS = 1000
_MAX_PUSHDOWN_KEYS = 2000


class KeyedTable:
    """A full snapshot plus the batches upserted since, merged on read and compacted periodically.

    An upsert writes only its own rows, to ``changes/<version>``. Every ``fold_every`` batches, compaction writes a new
    ``full/<version>``. A folder is visible only once its marker exists in ``commits``, so an interrupted write leaves
    the table unchanged, and the next job moves the uncommitted files to ``abandoned``. Only one writer may run at a time.

    Files are sorted by key, so a filter on the first key column reads only the pages that it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: StructType,
        fold_every: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.schema = schema
        self.fold_every = fold_every or Limit.FOLD_EVERY.of(spark)

    @property
    def version(self) -> int:
        """The number of batches committed to the table."""
        snapshot_version, change_versions = self._live_versions()
        return max([snapshot_version, *change_versions])

    def read(self) -> DataFrame:
        """Return the latest row for each key. Later upserts do not affect the returned DataFrame."""
        snapshot_version, change_versions = self._live_versions()
        snapshot_df = self._scan(full=snapshot_version).drop(VERSION)
        if not change_versions:
            return snapshot_df
        changes_df = self._scan(changes=change_versions)
        unchanged_df = snapshot_df.join(
            changes_df.select(*self.keys), self.keys, "left_anti"
        )
        latest_df = (
            changes_df
            if len(change_versions) == 1
            else top_per_group(changes_df, self.keys, [desc(VERSION)], 1, "_age")
        )
        return latest_df.select(*self.schema.names).unionByName(unchanged_df)

    def read_unreconciled(self) -> DataFrame:
        """Return the current rows and those superseded since the last compaction, each with its ``stored_version``.

        This is a plain scan without deduplication, and returns at most ``fold_every`` rows per key.
        """
        return self._scan(*self._live_versions())

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows of :meth:`read_unreconciled` whose first key column matches a value in ``keys_df``.

        A small key set is pushed down to the scan to skip pages. A large one would hit most pages, so it is semi-joined.
        """
        key_column = self.keys[0]
        df = self.read_unreconciled()
        distinct_df = keys_df.select(key_column).distinct()
        values = [value for (value,) in distinct_df.take(_MAX_PUSHDOWN_KEYS + 1)]
        return (
            df.filter(col(key_column).isin(values))
            if len(values) <= _MAX_PUSHDOWN_KEYS
            else df.join(distinct_df, key_column, "left_semi")
        )

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert rows or replace those with the same key, and return the batch as it was stored.

        Keys must be unique within the batch and not null.
        """
        snapshot_version, change_versions = self._live_versions()
        next_version = max([snapshot_version, *change_versions]) + 1
        if not snapshot_version:
            self._commit(df, "full", next_version)
            return self._scan(full=next_version).drop(VERSION)
        self._commit(df, "changes", next_version)
        if len(change_versions) + 1 >= self.fold_every:
            self._commit(self.read(), "full", next_version)
        return self._scan(changes=[next_version]).drop(VERSION)

    def superseded_folders(self) -> list[str]:
        """Return the folders that new reads no longer use, for a retention policy to remove."""
        snapshot, _ = self._live_versions()
        commits = self._commits()
        return [
            f"{self.folder}/{kind}/{version}"
            for version, kind in commits
            if version <= snapshot and (version, kind) != (snapshot, "full")
        ]

    def _commits(self) -> list[tuple[int, str]]:
        markers = (
            name.split("-")
            for name in folders.list_child_names(self.spark, f"{self.folder}/commits")
        )
        return sorted((int(version), kind) for version, kind in markers)

    def _live_versions(self) -> tuple[int, list[int]]:
        commits = self._commits()
        snapshot_version = max(
            (version for version, kind in commits if kind == "full"), default=0
        )
        return snapshot_version, [
            version for version, _ in commits if version > snapshot_version
        ]

    def _scan(self, full: int = 0, changes: Sequence[int] = ()) -> DataFrame:
        schema = StructType(list(self.schema)).add(VERSION, "long")
        paths = [f"{self.folder}/changes/{version}" for version in changes]
        if full:
            paths.append(f"{self.folder}/full/{full}")
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _commit(self, df: DataFrame, kind: str, version: int) -> None:
        versioned_df = df.select(
            *self.schema.names, lit(version).cast("long").alias(VERSION)
        )
        writer = versioned_df.sortWithinPartitions(*self.keys).write.option(
            "parquet.page.row.count.limit", _PAGE_ROWS
        )
        target = f"{self.folder}/{kind}/{version}"
        folders.move_to_archive(self.spark, target, f"{self.folder}/abandoned")
        writer.parquet(target)
        folders.create_marker(self.spark, f"{self.folder}/commits/{version}-{kind}")
