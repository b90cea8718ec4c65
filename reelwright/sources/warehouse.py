"""Table stores backed by a database in the session catalog or by an external system via a Spark connector."""

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import NullType, StringType, StructField, StructType

from reelwright.sources import folders
from reelwright.sources.scratch import materialize, new_folder, short_lived

logger = logging.getLogger(__name__)

_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"
# Characters that Spark escapes as %XX in partition directory names.
_ESCAPED_IN_PARTITIONS = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


class TableStore(Protocol):
    """Table storage interface used by the ingest and analysis jobs."""

    spark: SparkSession

    def ensure_table(self, name: str, schema: StructType) -> None:
        """Create the table if it does not exist; leave an existing table unchanged."""

    def read(self, name: str) -> DataFrame:
        """Read the full table."""

    def append(self, name: str, rows: DataFrame) -> int:
        """Append rows to the table and return the number written."""

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table with the given rows."""


def _observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return rows.observe(observation, count("*").alias("rows")), observation


@contextmanager
def _isolated_staging(spark: SparkSession) -> Iterator[None]:
    """Give the enclosed write its own staging directory.

    By default, all writes to a table share one staging directory, and a write commits any completed task output it
    finds there, including output from an earlier job that was killed before it could clean up.
    """
    previous_attempt_id = spark.conf.get(_ATTEMPT_ID_KEY, "0")
    spark.conf.set(_ATTEMPT_ID_KEY, str(uuid4().int % 2**31))
    try:
        yield
    finally:
        spark.conf.set(_ATTEMPT_ID_KEY, previous_attempt_id)


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(column: str, value: object) -> str:
    return f"PARTITION ({_quote_identifier(column)} = {_quote_literal(value)})"


class Warehouse:
    """A catalog database whose Parquet tables are stored under ``<location>/<table>``.

    Tables are external, so a session with a fresh in-memory catalog can re-register them with ``ensure_table``.
    """

    def __init__(self, spark: SparkSession, database: str, location: str) -> None:
        self.spark = spark
        self.database = database
        self.location = folders.qualify_path(spark, location)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Return a uniquely named warehouse in this run's scratch space, without creating its database."""
        return cls(spark, f"reelwright_{uuid4().hex}", new_folder(spark, "warehouse"))

    def qualify(self, name: str) -> str:
        """Return the fully qualified table name, quoted for use in SQL."""
        return _quote_identifier(self.database, name)

    def exists(self, name: str) -> bool:
        """Return whether the table is registered in the catalog."""
        return self.spark.catalog.tableExists(self.qualify(name))

    def ensure_database(self) -> None:
        """Create the database if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} LOCATION {_quote_literal(self.location)}"
        )

    def ensure_table(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        location: str | None = None,
    ) -> None:
        """Create the database and table if missing. An existing table is left unchanged, even if its schema differs."""
        self._finish_swap(name)
        if self.exists(name):
            return
        self.ensure_database()
        if location is None:
            location = self._folder(name)
            folders.make_folder(self.spark, location)
        added_fields = (
            StructField(column, StringType()) for column in self._added_columns(name)
        )
        schema = StructType(
            [
                *schema,
                *(column for column in added_fields if column.name not in schema.names),
            ]
        )
        if not partition_by and (partition_field := self._stored_partition(location)):
            partition_by = [partition_field.name]
            schema = (
                schema
                if partition_field.name in schema.names
                else StructType([*schema, partition_field])
            )
        partitioning = (
            f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualify(name)} ({schema.toDDL()}) USING parquet {partitioning} "
            f"LOCATION {_quote_literal(folders.qualify_path(self.spark, location))}"
        )
        if partition_by and folders.list_child_names(self.spark, location):
            self.spark.catalog.recoverPartitions(self.qualify(name))
            for value in self.retired_partitions(name):
                self._detach(name, partition_by[0], value)

    def require_table(self, name: str, schema: StructType) -> None:
        """Register a table written by an earlier run; raise ``FileNotFoundError`` if it does not exist."""
        self._finish_swap(name)
        if not self.exists(name) and not folders.exists(self.spark, self._folder(name)):
            raise FileNotFoundError(f"there is no table {name} in {self.location}")
        self.ensure_table(name, schema)

    def add_text_columns(self, name: str, columns: Sequence[str]) -> None:
        """Add string columns without rewriting the table. A marker records each column for later sessions."""
        for index, column in enumerate(columns, len(self._added_columns(name))):
            self.spark.sql(
                f"ALTER TABLE {self.qualify(name)} ADD COLUMNS ({_quote_identifier(column)} STRING)"
            )
            folders.create_marker(
                self.spark,
                f"{self.location}/_columns/{name}/{index:06}-{quote(column, safe='')}",
            )

    def _added_columns(self, name: str) -> list[str]:
        markers = sorted(
            folders.list_child_names(self.spark, f"{self.location}/_columns/{name}")
        )
        return [unquote(marker.partition("-")[2]) for marker in markers]

    def read(self, name: str) -> DataFrame:
        """Read the full table."""
        return self.spark.table(self.qualify(name))

    def append(self, name: str, rows: DataFrame) -> int:
        """Append rows by column name and return the number written. Columns added later default to null if missing."""
        missing_columns = set(self._added_columns(name)) - set(rows.columns)
        exprs = (
            "NULL" if column in missing_columns else _quote_identifier(column)
            for column in self.read(name).columns
        )
        observed_df, observation = _observe_row_count(rows.selectExpr(*exprs))
        with _isolated_staging(rows.sparkSession):
            observed_df.write.insertInto(self.qualify(name))
        return observation.get["rows"]

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Create or replace the table from ``rows``, which may be derived from the table being replaced.

        The old table stays readable until the write completes. Its files are then kept under ``<table>.replaced``.
        """
        if (
            self.exists(name)
            and self.spark.catalog.getTable(self.qualify(name)).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{self.qualify(name)} is not an external table, so it cannot be replaced without loss"
            )
        with folders.ReplaceableFolder(
            self.spark, self._folder(name)
        ).replacing() as staging_dir:
            rows.write.partitionBy(*partition_by).parquet(staging_dir)
        self._forget(name)
        self.ensure_table(name, rows.schema, partition_by)

    def _finish_swap(self, name: str) -> None:
        if folders.ReplaceableFolder(self.spark, self._folder(name)).finish_swap():
            self._forget(name)

    def _forget(self, name: str) -> None:
        """Drop an external table from the catalog without deleting its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualify(name)}")

    def replace_partition(
        self, name: str, rows: DataFrame, column: str, value: int | date | str
    ) -> int:
        """Idempotently overwrite one partition and return the number of rows written.

        The old rows stay readable until the write completes, and are then kept under ``_partitions``.
        """
        data_schema = StructType(
            [
                table_field
                for table_field in self.read(name).schema
                if table_field.name != column
            ]
        )
        observed_df, observation = _observe_row_count(
            rows.select(*map(_quote_identifier, data_schema.names)).to(data_schema)
        )
        partition_dir = f"{column}=" + _ESCAPED_IN_PARTITIONS.sub(
            lambda match: f"%{ord(match[0]):02X}", str(value)
        )
        swap_path = f"{self.location}/_partitions/{name}/{partition_dir}"
        with folders.ReplaceableFolder(
            self.spark, f"{self._folder(name)}/{partition_dir}", swap_path
        ).replacing() as staging_dir:
            observed_df.write.parquet(staging_dir)
        self.spark.sql(
            f"ALTER TABLE {self.qualify(name)} ADD IF NOT EXISTS {_partition_clause(column, value)}"
        )
        self.spark.catalog.refreshTable(self.qualify(name))
        return observation.get["rows"]

    def retire_partition(self, name: str, column: str, value: str) -> None:
        """Permanently drop a partition but keep its files. A marker records the drop for later sessions."""
        self._detach(name, column, value)
        if value not in self.retired_partitions(name):
            folders.create_marker(
                self.spark,
                f"{self.location}/_retired/{name}/{column}={quote(value, safe='')}",
            )

    def retired_partitions(self, name: str) -> list[str]:
        """Return the partition values dropped by ``retire_partition``."""
        markers = folders.list_child_names(
            self.spark, f"{self.location}/_retired/{name}"
        )
        return [unquote(marker.partition("=")[2]) for marker in markers]

    def _detach(self, name: str, column: str, value: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualify(name)} DROP IF EXISTS {_partition_clause(column, value)}"
        )

    def rewrite(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Replace a table with rows derived from it and return the old table's backup name.

        The new table is written alongside the old one and renamed only once complete. No files are moved, since a
        move is a copy on an object store; a marker records the new location for later sessions.
        """
        version = f"{len(self._rewrites(name)) + 1:06}_{uuid4().hex[:8]}"
        staging_table = f"{name}_{version}"
        backup_table = f"{name}_before_{version}"
        self.replace(staging_table, rows, partition_by)
        logger.info(
            "Rewrote table %s; its earlier files stay in %s", name, self._folder(name)
        )
        folders.create_marker(
            self.spark, f"{self.location}/_rewrites/{name}/{staging_table}"
        )
        self.spark.sql(
            f"ALTER TABLE {self.qualify(name)} RENAME TO {self.qualify(backup_table)}"
        )
        self.spark.sql(
            f"ALTER TABLE {self.qualify(staging_table)} RENAME TO {self.qualify(name)}"
        )
        return backup_table

    def _rewrites(self, name: str) -> list[str]:
        return folders.list_child_names(self.spark, f"{self.location}/_rewrites/{name}")

    def _folder(self, name: str) -> str:
        return f"{self.location}/{max(self._rewrites(name), default=name)}"

    def _stored_partition(self, location: str) -> StructField | None:
        """Infer the partition column from the directory layout, or return ``None`` if the data is unpartitioned."""
        partition_dir = next(
            (
                child
                for child in folders.list_child_names(self.spark, location)
                if "=" in child
            ),
            None,
        )
        if partition_dir is None:
            return None
        column = self.spark.read.parquet(location).schema[
            partition_dir.partition("=")[0]
        ]
        return (
            StructField(column.name, StringType())
            if column.dataType == NullType()
            else column
        )


@dataclass(frozen=True)
class ConnectorTableStore:
    """A table store backed by an external system, whose Spark connector creates each table on first write.

    Attributes:
        format: Connector name, such as ``"jdbc"`` or ``"orc"``.
        options: Connector options. A ``{table}`` placeholder in a value is replaced with the table name.
    """

    spark: SparkSession
    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    def ensure_table(self, name: str, schema: StructType) -> None:
        """Create the table if it does not exist by writing an empty DataFrame."""
        self._write(name, self.spark.createDataFrame([], schema), "ignore")

    def read(self, name: str) -> DataFrame:
        """Read the full table."""
        return (
            self.spark.read.format(self.format)
            .options(**self._options_for(name))
            .load()
        )

    def append(self, name: str, rows: DataFrame) -> int:
        """Append rows to the table and return the number written."""
        observed_df, observation = _observe_row_count(rows)
        with _isolated_staging(rows.sparkSession):
            self._write(name, observed_df, "append")
        return observation.get["rows"]

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table with the given rows."""
        self._write(name, rows, "overwrite")

    def _write(self, name: str, rows: DataFrame, mode: str) -> None:
        rows.write.format(self.format).options(**self._options_for(name)).mode(
            mode
        ).save()

    def _options_for(self, name: str) -> dict[str, str]:
        return {
            key: value.replace("{table}", name) for key, value in self.options.items()
        }
