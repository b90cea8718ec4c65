"""Queries that ingest raw extracts into the warehouse."""

from contextlib import suppress
from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    map_from_arrays,
    try_element_at,
)

from reelwright.jobs import ingest, publishing
from reelwright.jobs.daily import DailyLoader, list_dated_extracts, read_dated_movies
from reelwright.jobs.withdrawal import NamedLoads
from reelwright.operators.conform import non_string_fields
from reelwright.plans.deliveries import daily_churn
from reelwright.plans.summaries import stack_summaries
from reelwright.schema import MOVIE_COLUMNS, MOVIE_SCHEMA, MOVIE_TABLE
from reelwright.sources.extracts import describe_structure, read_extract
from reelwright.sources.landing import unescape_file_name, land_files
from reelwright.sources.scratch import materialize, new_folder
from reelwright.sources.tables import read_table, table_path
from reelwright.sources.warehouse import Warehouse


def _land_extract(spark: SparkSession, data_dir: str) -> str:
    landing_dir = new_folder(spark, "landing")
    land_files(read_table(spark, data_dir, "extract_files"), landing_dir)
    return landing_dir


def _land_daily_extracts(spark: SparkSession, data_dir: str) -> dict[date, str]:
    landing_dir = new_folder(spark, "landing")
    land_files(
        read_table(spark, data_dir, "extract_files"),
        landing_dir,
        subfolder=col("extract_date"),
    )
    return list_dated_extracts(spark, landing_dir)


def _create_populated_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    ingest.append_movies(warehouse, read_table(spark, data_dir, "movie"))
    return warehouse


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory of source CSV files into untyped rows, using each file's own header.

    Returns one row per record, including duplicates, with ``file_name`` and the schema columns as strings. A value is
    null if the file lacks the column, the record has too few fields, or the field holds a null marker. Extra fields and
    unclosed quotes fail the read.
    """
    raw_df = read_extract(spark, _land_extract(spark, data_dir), MOVIE_COLUMNS)
    return raw_df.withColumn("file_name", unescape_file_name("file_name"))


def csv_structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source file's header and record structure against the declared schema before loading.

    Returns one row per file, including malformed files. A record is ragged if its field count differs from the
    header's. Missing and extra column names are reported as sorted, comma-separated lists.
    """
    return describe_structure(
        read_table(spark, data_dir, "extract_files"), MOVIE_COLUMNS
    )


def coerce_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw string fields to the declared types without dropping rows.

    Missing or unparseable values default to null for ``budget`` and ``release_date``, 0 for the id and the other
    measures, and true for ``adult``. Integer columns truncate fractions. Movies with unparseable ids all get id 0.
    """
    return ingest.cast_movie_columns(
        read_table(spark, data_dir, "movie_extract")
    ).select(*MOVIE_COLUMNS)


def ingest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all source files into a new warehouse as a single load and return the movie table.

    The job casts the records, overwrites the Parquet snapshot, creates the database and table, appends every record and
    logs the row counts. Nothing is deduplicated at this stage.
    """
    warehouse = Warehouse.temporary(spark)
    ingest.ingest_extract(
        warehouse, _land_extract(spark, data_dir), new_folder(spark, "snapshot")
    )
    return warehouse.read(MOVIE_TABLE)


def ingest_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``ingest_movies``, but also parse release dates given as timestamps, day-first dates or partial dates.

    ``03/04/2020`` parses as 3 April and ``2020`` as 1 January. A file may mix formats.
    """
    date_formats = (
        "yyyy-MM-dd",
        "yyyy-MM-dd HH:mm:ss",
        "dd/MM/yyyy",
        "yyyy-MM",
        "yyyy",
    )
    warehouse = Warehouse.temporary(spark)
    ingest.ingest_extract(
        warehouse,
        _land_extract(spark, data_dir),
        new_folder(spark, "snapshot"),
        date_formats,
    )
    return warehouse.read(MOVIE_TABLE)


def evolve_movie_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the daily extracts in order with schema evolution, adding each new header column to the table.

    Returns every record with the declared columns and ``keywords``, which is null if the source file lacked it.
    """
    warehouse = Warehouse.temporary(spark)
    warehouse.ensure_table(MOVIE_TABLE, MOVIE_SCHEMA)
    for extract_path in _land_daily_extracts(spark, data_dir).values():
        ingest.ingest_widening(warehouse, extract_path)
    movies_df = warehouse.read(MOVIE_TABLE)
    keywords = (
        col("keywords") if "keywords" in movies_df.columns else lit(None).cast("string")
    )
    return movies_df.select(*MOVIE_COLUMNS, keywords.alias("keywords"))


def withdraw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each daily extract to the movie table, roll back the oldest, and return the summaries before and after.

    ``moment`` is ``loaded`` or ``withdrawn``, and the other columns match ``analyze_genres``. An extra row with
    ``table_name`` set to ``movie`` holds the table's row count.
    """
    warehouse = Warehouse.temporary(spark)
    extracts = _land_daily_extracts(spark, data_dir)
    loads = NamedLoads(warehouse)

    def publish_and_materialize(stage: str) -> DataFrame:
        publishing.analyze(warehouse)
        row_count_df = warehouse.read(MOVIE_TABLE).agg(
            lit(MOVIE_TABLE).alias("table_name"), count("*").alias("movie_count")
        )
        df = stack_summaries(publishing.read_summaries(warehouse)).unionByName(
            row_count_df, allowMissingColumns=True
        )
        return materialize(df.select(lit(stage).alias("moment"), "*"))

    loads.append("initial", read_table(spark, data_dir, "movie"))
    for extract_date, extract_path in extracts.items():
        loads.append(str(extract_date), ingest.read_movies(spark, extract_path))
    loaded_df = publish_and_materialize("loaded")
    if extracts:
        loads.withdraw(str(min(extracts)))
    return loaded_df.union(publish_and_materialize("withdrawn"))


def end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files into the existing movie table, publish the summaries and return their union.

    Deduplication ignores load order, so loading a file twice does not change the results. If ingestion fails, nothing
    is published. The columns match ``analyze_genres``.
    """
    warehouse = _create_populated_warehouse(spark, data_dir)
    publishing.ingest_and_analyze(
        warehouse, _land_extract(spark, data_dir), new_folder(spark, "snapshot")
    )
    return stack_summaries(publishing.read_summaries(warehouse))


def daily_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the daily extracts in order, overwriting the snapshot and appending to the table, and report row counts.

    Returns one row per ``extract_date``. ``table_rows`` and ``table_ids`` are counted on the stored table after that
    day's run.
    """
    warehouse = Warehouse.temporary(spark)
    snapshot_path = new_folder(spark, "snapshot")
    runs = []
    for extract_date, extract_path in _land_daily_extracts(spark, data_dir).items():
        report = ingest.ingest_extract(warehouse, extract_path, snapshot_path)
        snapshot_rows = spark.read.schema(MOVIE_SCHEMA).parquet(snapshot_path).count()
        table_counts = (
            warehouse.read(MOVIE_TABLE).agg(count("*"), count_distinct("id")).first()
        )
        runs.append((extract_date, *astuple(report), snapshot_rows, *table_counts))
    count_columns = (
        "input_rows",
        "loaded_rows",
        "snapshot_rows",
        "table_rows",
        "table_ids",
    )
    return spark.createDataFrame(
        runs,
        ", ".join(["extract_date date", *(f"{name} long" for name in count_columns)]),
    )


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure during the last daily load, restart twice, and count the stored rows and votes per id.

    Returns one row per ``extract_date`` and ``id``. The counts match an uninterrupted run, because the retried load
    overwrites its earlier output and completed loads are skipped.
    """
    warehouse = Warehouse.temporary(spark)
    extracts = _land_daily_extracts(spark, data_dir)

    def fail_on_last_load(extract_date: date, row_count: int) -> None:
        if extract_date == max(extracts):
            raise InterruptedError(
                f"stopped after writing {row_count} rows of {extract_date}"
            )

    with suppress(InterruptedError):
        DailyLoader(warehouse).run(extracts, audit=fail_on_last_load)
    for _ in ("restart", "run with nothing new"):
        loader = DailyLoader(warehouse)
        loader.run(extracts)
    grouped = warehouse.read(loader.table).groupBy("extract_date", "id")
    return grouped.agg(
        count("*").alias("row_count"), F.sum("vote_count").alias("total_votes")
    )


def load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the published snapshot to the schema, append it to the existing movie table, and return the table.

    Undeclared columns are dropped and fractional budgets are truncated. A null id fails the entire load.
    """
    warehouse = _create_populated_warehouse(spark, data_dir)
    ingest.load_snapshot(warehouse, table_path(data_dir, "movie_snapshot"))
    return warehouse.read(MOVIE_TABLE)


def extract_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only fully valid raw rows, and return one row per invalid field of the quarantined rows.

    A field is invalid if it is present but cannot be parsed as its type; a missing id is also invalid. ``raw_id`` and
    ``raw_value`` hold the unmodified source values.
    """
    warehouse = Warehouse.temporary(spark)
    ingest.ingest_strictly(
        warehouse, read_table(spark, data_dir, "movie_extract"), quarantine="quarantine"
    )
    typed_columns = [field.name for field in non_string_fields(MOVIE_SCHEMA)]
    raw_value = try_element_at(
        map_from_arrays(lit(typed_columns), array(*typed_columns)), "column_name"
    )
    invalid_fields_df = warehouse.read("quarantine").withColumn(
        "column_name", explode("bad_columns")
    )
    return invalid_fields_df.select(
        col("id").alias("raw_id"), "column_name", raw_value.alias("raw_value")
    )


def compact_movie_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the movie table by release year, dropping exact duplicates, and compare yearly counts before and after.

    Rows that share an id but differ in any column are all kept, so the summaries do not change. Rows without a release
    date have a null year.
    """
    warehouse = _create_populated_warehouse(spark, data_dir)
    old_df = warehouse.read(ingest.compact_movies(warehouse))
    year = F.year("release_date").alias("year")
    # Select id only from the compacted table, so a null id identifies the pre-compaction rows in the union.
    union_df = (
        warehouse.read(MOVIE_TABLE)
        .select(year, "id")
        .unionByName(old_df.select(year), allowMissingColumns=True)
    )
    return union_df.groupBy("year").agg(
        count_if(col("id").isNull()).alias("rows_before"),
        count("id").alias("rows_after"),
        count_distinct("id").alias("id_count"),
    )


def extract_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, changed, unchanged and dropped movies in each daily extract relative to the previous one.

    Returns one row per ``extract_date``. An id counts as changed if any of its typed records changed. A high share of
    unchanged ids favors merging snapshots over appending them; a spike in dropped ids suggests an incomplete extract.
    """
    extracts = _land_daily_extracts(spark, data_dir)
    return daily_churn(read_dated_movies(spark, extracts), list(extracts))
