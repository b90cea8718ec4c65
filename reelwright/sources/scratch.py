"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table cuts lineage and outlives any executor. Unlike a checkpoint it can be read by column and has a
known size, which later joins are planned by.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from reelwright.session import Limit
from reelwright.sources import folders
from reelwright.sources.folders import TemporaryFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_application_folders: dict[str, TemporaryFolder] = {}
_block_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "block_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    spark_context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark_context.getCheckpointDir()
    ):
        return checkpoint_dir
    if spark_context.master.partition("[")[0] in ("local", "local-cluster"):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, deleted when the application or the :func:`short_lived` block ends."""
    return f"{_get_application_folder(spark).location}/{prefix}-{uuid4().hex}"


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written inside the block on exit, so that a long-running job does not run out of space."""
    folder = TemporaryFolder(spark, _get_application_folder(spark).location)
    token = _block_folder.set(folder)
    try:
        yield
    finally:
        _block_folder.reset(token)
        folder.remove()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside the block, clean up each query's shuffle files when it ends rather than at a later garbage collection.

    Useful for a chain of heavy steps that each materialize their result: only one step's shuffle files stay on disk.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP, "false")


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    if scoped_folder := _block_folder.get():
        return scoped_folder
    shared_path = shared_folder(spark)
    if shared_path not in _application_folders:
        _application_folders[shared_path] = TemporaryFolder(spark, shared_path)
    return _application_folders[shared_path]


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and return a scan of the result. If given, ``folder`` must not exist yet."""
    folder = folder or new_folder(rows.sparkSession, "rows")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@dataclass(frozen=True)
class Stored:
    """A materialized table and the statistics collected when it was written."""

    rows: DataFrame
    row_count: int
    size_in_bytes: int
    metrics: dict[str, Any]

    @property
    def can_broadcast(self) -> bool:
        """Whether both the row count and the stored size are within the session's broadcast limits."""
        spark = self.rows.sparkSession
        within_row_limit = self.row_count <= Limit.BROADCAST_ROWS.of(spark)
        return within_row_limit and self.size_in_bytes <= Limit.BROADCAST_BYTES.of(
            spark
        )

    def select(self, *columns: Column | str) -> "Stored":
        """Select or rename columns; the recorded size remains an upper bound for the result."""
        return replace(self, rows=self.rows.select(*columns))


def store(rows: DataFrame, **metrics: Column) -> Stored:
    """Materialize rows, counting them and evaluating the aggregates in ``metrics`` in the same pass."""
    folder = new_folder(rows.sparkSession, "rows")
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    materialized_df = materialize(
        rows.observe(observation, count("*").alias("_rows"), *metric_exprs), folder
    )
    metric_values = dict(observation.get)
    return Stored(
        materialized_df,
        metric_values.pop("_rows"),
        folders.size_in_bytes(rows.sparkSession, folder),
        metric_values,
    )
