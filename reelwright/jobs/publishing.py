"""The analysis job, which publishes the summary tables, and the entry point that runs it after ingestion."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.types import StructType

from reelwright.functions.coercion import ISO_DATES
from reelwright.jobs.ingest import LoadReport, ingest_extract
from reelwright.plans.summaries import SUMMARY_TABLES, summarize, yearly_totals
from reelwright.rules import DEFAULT_RULES, Rules
from reelwright.schema import MOVIE_TABLE
from reelwright.sources.warehouse import TableStore, Warehouse

logger = logging.getLogger(__name__)


def analyze(table_store: TableStore, rules: Rules = DEFAULT_RULES) -> None:
    """Clean the movie data and overwrite all summary tables sequentially."""
    for name, summary_df in summarize(table_store.read(MOVIE_TABLE), rules).items():
        table_store.replace(name, summary_df)
        logger.info("Replaced table %s", name)


def publish_summary(
    table_store: TableStore,
    movies_df: DataFrame,
    name: str,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Clean the movie data and overwrite the summary table ``name``."""
    table_store.replace(
        name, SUMMARY_TABLES[name](yearly_totals(movies_df, rules), rules)
    )


def read_summaries(table_store: TableStore) -> dict[str, DataFrame]:
    """Return the published summary tables, keyed by name."""
    return {name: table_store.read(name) for name in SUMMARY_TABLES}


def ingest_and_analyze(
    table_store: TableStore,
    extract_paths: str | Sequence[str],
    snapshot_path: str,
    rules: Rules = DEFAULT_RULES,
    date_layouts: Sequence[str] = ISO_DATES,
) -> LoadReport:
    """Ingest an extract, then publish the summaries. An error in either stage propagates and aborts the run."""
    report = ingest_extract(table_store, extract_paths, snapshot_path, date_layouts)
    analyze(table_store, rules)
    return report


class ReleasePublisher:
    """Publish a set of tables atomically.

    Readers query views named after the tables. Each view selects the partition of ``<name>_by_release`` for the latest
    release in the log. A release is committed by a single append to the log, which is the last step of publishing.
    """

    def __init__(self, warehouse: Warehouse, log_table: str = "releases") -> None:
        self.warehouse = warehouse
        self.log = log_table
        warehouse.ensure_table(
            log_table,
            StructType().add("release", "long").add("published_at", "timestamp"),
        )

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        audit: Callable[[str, int], None] | None = None,
    ) -> int:
        """Stage all tables as the next release, commit it and return its id.

        ``audit`` is called with the table name and row count after each write. If it raises, or the job stops for any
        other reason, readers still see the previous release, and the next publish reuses the uncommitted release id.
        """
        release_id = (
            self.warehouse.read(self.log).agg(F.max("release")).first()[0] or 0
        ) + 1
        for name, df in tables.items():
            row_count = self._stage(release_id, name, df)
            if audit:
                audit(name, row_count)
        entry = {"release": lit(release_id), "published_at": current_timestamp()}
        self.warehouse.append(
            self.log, self.warehouse.spark.range(1, numPartitions=1).withColumns(entry)
        )
        logger.info("Published release %d", release_id)
        return release_id

    def _stage(self, release_id: int, name: str, df: DataFrame) -> int:
        warehouse = self.warehouse
        backing_table = f"{name}_by_release"
        warehouse.ensure_table(
            backing_table,
            StructType(list(df.schema)).add("release", "long"),
            partition_by=["release"],
        )
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.qualify(name)} AS "
            f"SELECT * EXCEPT (release) FROM {warehouse.qualify(backing_table)} "
            f"WHERE release = (SELECT max(release) FROM {warehouse.qualify(self.log)})"
        )
        return warehouse.replace_partition(backing_table, df, "release", release_id)
