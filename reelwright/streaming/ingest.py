"""Ingest CSV files as they arrive in a landing directory."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reelwright.functions.coercion import ISO_DATES
from reelwright.jobs.ingest import read_movies
from reelwright.schema import MOVIE_SCHEMA
from reelwright.sources.extracts import uri_to_escaped_path
from reelwright.sources.scratch import short_lived
from reelwright.sources.warehouse import Warehouse
from reelwright.streaming.replay import file_stream

logger = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class LandingIngest:
    """Appends typed records from each new file to a table, exactly once.

    The stream only discovers new files. Each micro-batch goes through the batch reader, so every file is parsed with
    its own header and large files are split. Each micro-batch overwrites its own table partition, which makes retries
    after a restart idempotent.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        checkpoint: str,
        table: str = "landed_movie",
        date_layouts: Sequence[str] = ISO_DATES,
    ) -> None:
        self.warehouse = warehouse
        self.checkpoint = checkpoint
        self.table = table
        self.date_layouts = date_layouts
        schema = StructType(
            [*StructType().add("file_name", "string"), *MOVIE_SCHEMA]
        ).add("batch_id", "long")
        warehouse.ensure_table(table, schema, partition_by=["batch_id"])

    def follow(
        self, landing_dir: str, files_per_batch: int = 10_000
    ) -> DataStreamWriter:
        """Return a stream writer that ingests new files from ``landing_dir``."""
        spark = self.warehouse.spark

        def process_batch(files_df: DataFrame, batch_id: int) -> None:
            if paths := [
                uri_to_escaped_path(row.file_path) for row in files_df.collect()
            ]:
                with short_lived(spark):
                    movies = read_movies(spark, paths, self.date_layouts)
                    row_count = self.warehouse.replace_partition(
                        self.table, movies, "batch_id", batch_id
                    )
                logger.info(
                    "Loaded %d rows of %d files into table %s",
                    row_count,
                    len(paths),
                    self.table,
                )

        reader = file_stream(spark).format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        new_files = (
            reader.option("maxFilesPerTrigger", files_per_batch)
            .load(landing_dir)
            .select("_metadata.file_path")
        )
        return new_files.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", self.checkpoint
        )

    def read(self) -> DataFrame:
        """Return all ingested records with their source ``file_name``."""
        return self.warehouse.read(self.table).drop("batch_id")
