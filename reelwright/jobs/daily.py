"""Resumable loading of daily extracts."""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.types import StructType

from reelwright.functions.coercion import ISO_DATES
from reelwright.jobs.ingest import read_movies
from reelwright.schema import MOVIE_COLUMNS, MOVIE_SCHEMA
from reelwright.sources import folders
from reelwright.sources.scratch import short_lived
from reelwright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_DATED_SCHEMA = StructType(list(MOVIE_SCHEMA)).add("extract_date", "date")


def list_dated_extracts(spark: SparkSession, landing_dir: str) -> dict[date, str]:
    """Map dates to the immediate subdirectories of ``landing_dir`` named like ``2024-03-01``, oldest first."""
    if not folders.exists(spark, landing_dir):
        raise FileNotFoundError(f"there is no folder {landing_dir}")
    names = sorted(
        name
        for name in folders.list_child_names(spark, landing_dir)
        if re.fullmatch(r"\d{4}-\d\d-\d\d", name)
    )
    return {date.fromisoformat(name): f"{landing_dir}/{name}" for name in names}


def read_dated_movies(spark: SparkSession, extracts: Mapping[date, str]) -> DataFrame:
    """Read the extracts from :func:`list_dated_extracts` in one scan, as typed records with an ``extract_date``."""
    if not extracts:
        return spark.createDataFrame([], _DATED_SCHEMA)
    extract_date = (
        substring_index("file_name", "/", 1).cast("date").alias("extract_date")
    )
    return read_movies(spark, list(extracts.values()), with_folder=True).select(
        *MOVIE_COLUMNS, extract_date
    )


class DailyLoader:
    """Load each dated extract exactly once, even across job restarts.

    Each load writes its own partition and is then recorded in the ledger table. A load interrupted between these steps
    is safe to retry, because the retry overwrites the partition.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str = "movie_by_extract_date",
        date_layouts: Sequence[str] = ISO_DATES,
    ) -> None:
        self.warehouse = warehouse
        self.table = table
        self.date_layouts = date_layouts
        self.ledger = f"{table}_finished"
        warehouse.ensure_table(table, _DATED_SCHEMA, partition_by=["extract_date"])
        warehouse.ensure_table(
            self.ledger,
            StructType().add("extract_date", "date").add("row_count", "long"),
        )

    def finished(self) -> set[date]:
        """Return the dates of all completed loads."""
        return {
            entry.extract_date for entry in self.warehouse.read(self.ledger).collect()
        }

    def write(self, extract_date: date, extract_path: str) -> int:
        """Overwrite a date's partition and return its row count, without marking the load complete."""
        with short_lived(self.warehouse.spark):
            movies_df = read_movies(
                self.warehouse.spark, extract_path, self.date_layouts
            )
            return self.warehouse.replace_partition(
                self.table, movies_df, "extract_date", extract_date
            )

    def finish(self, extract_date: date, row_count: int) -> None:
        """Mark a date's load as complete in the ledger table."""
        entry = {"extract_date": lit(extract_date), "row_count": lit(row_count)}
        self.warehouse.append(
            self.ledger,
            self.warehouse.spark.range(1, numPartitions=1).withColumns(entry),
        )
        logger.info(
            "Loaded %d rows of %s into table %s", row_count, extract_date, self.table
        )

    def run(
        self,
        extracts: Mapping[date, str],
        audit: Callable[[date, int], None] | None = None,
    ) -> list[date]:
        """Load the pending extracts, oldest first, and return their dates.

        ``audit`` is called with the date and row count after each write. If it raises, the run aborts and that date is
        reloaded on the next run.
        """
        pending_dates = sorted(set(extracts) - self.finished())
        for extract_date in pending_dates:
            row_count = self.write(extract_date, extracts[extract_date])
            if audit:
                audit(extract_date, row_count)
            self.finish(extract_date, row_count)
        return pending_dates
