"""Ingest raw extracts and published snapshots into the warehouse."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, size, when, year
from pyspark.sql.types import StructField

from reelwright.functions.coercion import ISO_DATES, is_missing, parse_as
from reelwright.operators.conform import (
    SchemaViolation,
    coerce,
    conform_to_schema,
    parse_typed_columns,
    require_non_null,
    non_string_fields,
)
from reelwright.schema import (
    MOVIE_COLUMNS,
    MOVIE_SCHEMA,
    MOVIE_TABLE,
    COERCION_DEFAULTS,
)
from reelwright.sources import folders
from reelwright.sources.extracts import header_names, parse_records, read_documents
from reelwright.sources.scratch import materialize, short_lived
from reelwright.sources.warehouse import TableStore, Warehouse

logger = logging.getLogger(__name__)

# Partition column of the movie table after compaction.
RELEASE_YEAR = "release_year"

# Matches the directory entries left by a completed or interrupted Parquet write.
_SNAPSHOT_FILE_PATTERN = re.compile(
    r"part-.*\.parquet|\..*\.crc|_SUCCESS|_temporary|__magic.*"
)


@dataclass(frozen=True)
class LoadReport:
    """Counts of the rows read from the source and written to the target table."""

    rows_read: int
    rows_loaded: int


def cast_movie_columns(
    raw_df: DataFrame, date_layouts: Sequence[str] = ISO_DATES
) -> DataFrame:
    """Cast raw string columns to the movie schema, using defaults for missing or unparseable values."""
    return coerce(raw_df, MOVIE_SCHEMA, COERCION_DEFAULTS, date_layouts)


def read_movies(
    spark: SparkSession,
    extract_paths: str | Sequence[str],
    date_layouts: Sequence[str] = ISO_DATES,
    with_folder: bool = False,
) -> DataFrame:
    """Read CSV files as typed records with a ``file_name`` column; see :func:`read_documents`."""
    raw_df = parse_records(
        read_documents(spark, extract_paths, with_folder=with_folder), MOVIE_COLUMNS
    )
    return parse_typed_columns(raw_df, MOVIE_SCHEMA, COERCION_DEFAULTS, date_layouts)


def publish_snapshot(movies_df: DataFrame, snapshot_path: str) -> None:
    """Write the movies as Parquet to ``snapshot_path``, replacing the previous snapshot.

    The data is written once to a sibling staging directory and swapped in when complete. The previous snapshot is
    archived under ``<snapshot_path>.replaced``. A path containing unexpected subdirectories or files is rejected, as it
    is most likely a typo.
    """
    spark = movies_df.sparkSession
    for name in folders.list_child_names(spark, snapshot_path):
        if not _SNAPSHOT_FILE_PATTERN.fullmatch(name):
            raise FileExistsError(f"{snapshot_path} is not a snapshot: it holds {name}")
    with folders.ReplaceableFolder(spark, snapshot_path).replacing() as staging_dir:
        movies_df.write.parquet(staging_dir)
    logger.info("Published the snapshot at %s", snapshot_path)


def append_movies(table_store: TableStore, df: DataFrame) -> int:
    """Append rows to the movie table, creating it if needed. Any null id fails the entire load."""
    movies_df = conform_to_schema(df, MOVIE_SCHEMA)
    require_non_null(movies_df, MOVIE_SCHEMA)
    table_store.ensure_table(MOVIE_TABLE, MOVIE_SCHEMA)
    return table_store.append(
        MOVIE_TABLE, _add_partition_column(table_store, movies_df)
    )


def _add_partition_column(table_store: TableStore, movies_df: DataFrame) -> DataFrame:
    is_compacted = RELEASE_YEAR in table_store.read(MOVIE_TABLE).columns
    return (
        movies_df.withColumn(RELEASE_YEAR, year("release_date"))
        if is_compacted
        else movies_df
    )


def ingest_extract(
    table_store: TableStore,
    extract_paths: str | Sequence[str],
    snapshot_path: str,
    date_layouts: Sequence[str] = ISO_DATES,
) -> LoadReport:
    """Parse a CSV extract, publish it as the Parquet snapshot and append it to the movie table.

    The extract is parsed once. A malformed file fails the job before the previous snapshot or the table is modified.
    """
    with short_lived(table_store.spark):
        publish_snapshot(
            read_movies(table_store.spark, extract_paths, date_layouts).drop(
                "file_name"
            ),
            snapshot_path,
        )
    return load_snapshot(table_store, snapshot_path)


def ingest_widening(
    warehouse: Warehouse,
    extract_paths: str | Sequence[str],
    date_layouts: Sequence[str] = ISO_DATES,
    max_new_cols: int = 100,
) -> list[str]:
    """Append an extract with schema evolution, adding new columns as strings, and return the new column names.

    Existing rows are not rewritten and are null in the new columns. The table is unchanged if a file is malformed, if
    two column names differ only in case, or if ``max_new_cols`` is exceeded, which suggests files without a header.
    """
    warehouse.ensure_table(MOVIE_TABLE, MOVIE_SCHEMA)
    existing_cols = warehouse.read(MOVIE_TABLE).columns
    with short_lived(warehouse.spark):
        documents_df = read_documents(warehouse.spark, extract_paths)
        new_cols = sorted(
            row.name
            for row in header_names(documents_df)
            .filter(~col("name").isin(existing_cols))
            .take(max_new_cols + 1)
        )
        if len(new_cols) > max_new_cols:
            raise SchemaViolation(f"the extract has over {max_new_cols} new columns")
        all_cols = [*{*existing_cols, RELEASE_YEAR}, *new_cols]
        if len({name.lower() for name in all_cols}) < len(all_cols):
            raise SchemaViolation(
                f"one of the new columns {new_cols} is reserved or differs from another only in case"
            )

        # Extra columns can have arbitrary names, so use positional aliases until they are written.
        extra_cols = [
            name for name in (*existing_cols, *new_cols) if name not in MOVIE_COLUMNS
        ]
        raw_df = parse_records(documents_df, [*MOVIE_COLUMNS, *extra_cols])
        raw_df = raw_df.toDF(
            "file_name",
            *MOVIE_COLUMNS,
            *(f"further_{i}" for i in range(len(extra_cols))),
        )
        movies_df = materialize(
            parse_typed_columns(
                raw_df.drop("file_name"), MOVIE_SCHEMA, COERCION_DEFAULTS, date_layouts
            )
        )
        warehouse.add_text_columns(MOVIE_TABLE, new_cols)
        rows_loaded = warehouse.append(
            MOVIE_TABLE,
            _add_partition_column(
                warehouse, movies_df.toDF(*MOVIE_COLUMNS, *extra_cols)
            ),
        )
    logger.info(
        "Loaded %d rows into table %s, with the new columns %s",
        rows_loaded,
        MOVIE_TABLE,
        new_cols,
    )
    return new_cols


def load_snapshot(table_store: TableStore, snapshot_path: str) -> LoadReport:
    """Append a published Parquet snapshot to the movie table, enforcing the movie schema."""
    snapshot_df = table_store.spark.read.parquet(snapshot_path)
    return _build_load_report(
        snapshot_df.count(), append_movies(table_store, snapshot_df)
    )


def _build_load_report(rows_read: int, rows_loaded: int) -> LoadReport:
    logger.info(
        "Read %d rows and loaded %d into table %s", rows_read, rows_loaded, MOVIE_TABLE
    )
    return LoadReport(rows_read, rows_loaded)


def compact_movies(warehouse: Warehouse) -> str:
    """Rewrite the movie table without exact duplicates, partitioned by release year; return the old table's name."""
    deduped_df = warehouse.read(MOVIE_TABLE).drop(RELEASE_YEAR).distinct()
    # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
    rebalanced_df = deduped_df.withColumn(RELEASE_YEAR, year("release_date")).hint(
        "rebalance", RELEASE_YEAR
    )
    return warehouse.rewrite(MOVIE_TABLE, rebalanced_df, partition_by=[RELEASE_YEAR])


def _is_invalid(field: StructField, date_layouts: Sequence[str]) -> Column:
    text = col(field.name)
    is_unparseable = parse_as(text, field.dataType, date_layouts).isNull()
    return is_unparseable & ~is_missing(text) if field.nullable else is_unparseable


def ingest_strictly(
    table_store: TableStore,
    raw_df: DataFrame,
    quarantine: str = "quarantine",
    date_layouts: Sequence[str] = ISO_DATES,
) -> LoadReport:
    """Load valid raw rows and quarantine invalid ones instead of substituting defaults.

    Rows with an unparseable field or a missing id are appended unchanged to the ``quarantine`` table, with the names
    of the invalid fields in ``bad_columns``.
    """
    bad_col_names = (
        when(_is_invalid(field, date_layouts), field.name)
        for field in non_string_fields(MOVIE_SCHEMA)
    )
    validated_df = raw_df.withColumn(
        "bad_columns", array_compact(array(*bad_col_names))
    )
    is_valid = size("bad_columns") == 0
    table_store.ensure_table(quarantine, validated_df.schema)
    rows_quarantined = table_store.append(quarantine, validated_df.filter(~is_valid))
    rows_loaded = append_movies(
        table_store, cast_movie_columns(validated_df.filter(is_valid), date_layouts)
    )
    return _build_load_report(rows_loaded + rows_quarantined, rows_loaded)
