"""Helpers for building small tables and for comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwright.schema import MOVIE_SCHEMA
from reelwright.session import Limit

UPDATE_SCHEMA = StructType(
    [
        *StructType()
        .add("update_id", "long")
        .add("updated_at", "timestamp")
        .add("received_at", "timestamp"),
        *StructType().add("is_removed", "boolean"),
        *MOVIE_SCHEMA,
    ]
)
FIRST_MONDAY = datetime(2024, 3, 4, tzinfo=UTC)

# Force small test data through the large-data code paths: salted joins, many slices and file splitting.
LARGE_DATA_CONFIG = {
    Limit.BROADCAST_ROWS.key: "-1",
    Limit.HOT_KEY_ROWS.key: "3",
    Limit.COMPARED_TEXTS.key: "1",
    Limit.WHOLE_FILE_BYTES.key: "0",
    Limit.PIECE_BYTES.key: "300",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Override Spark session settings and restore them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def measured(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Collect I/O and shuffle task metrics for jobs run in the block. The yielded dict is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = {}
    sc.setJobGroup(job_group, "measured")
    try:
        yield metrics
    finally:
        sc._jsc.clearJobGroup()
    metrics.update(get_task_metrics(spark, job_group))


def get_task_metrics(spark: SparkSession, job_group: str) -> dict[str, int]:
    """Return task metrics summed over a job group. A streaming query uses its run id as its job group."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    names = (
        "inputRecords",
        "outputRecords",
        "outputBytes",
        "shuffleWriteRecords",
        "shuffleWriteBytes",
        "resultSize",
    )
    return {name: sum(getattr(stage, name)() for stage in stages) for name in names}


def make_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def make_df(
    spark: SparkSession,
    rows: Iterable[dict | tuple],
    schema: StructType | str = MOVIE_SCHEMA,
) -> DataFrame:
    """Build a small DataFrame, using the movie schema by default."""
    return spark.createDataFrame(
        make_arrow_table(
            rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
    )


def movie(movie_id: int | None, **overrides) -> dict:
    """Build a movie record from valid defaults and the given overrides."""
    defaults = {
        "release_date": date(2010, 6, 1),
        "genres": "Drama",
        "runtime": 100,
        "budget": 100,
        "revenue": 200,
        "vote_count": 10,
        "vote_average": 6.0,
    }
    return {"id": movie_id} | defaults | overrides


def update(
    update_id: int,
    movie_id: int,
    hour: float,
    delay: float = 0,
    removed: bool = False,
    **overrides,
) -> dict:
    """Build an update with an event time ``hour`` hours after ``FIRST_MONDAY``, received ``delay`` hours later."""
    updated_at = FIRST_MONDAY + timedelta(hours=hour)
    metadata = {
        "update_id": update_id,
        "updated_at": updated_at,
        "received_at": updated_at + timedelta(hours=delay),
    }
    return (
        metadata
        | {"is_removed": removed}
        | ({"id": movie_id} if removed else movie(movie_id, **overrides))
    )


def items(text: str | None) -> list[str]:
    """Split a comma-separated string into distinct, non-empty items, trimmed and lowercased."""
    stripped = (item.strip(" \t\n\v\f\r") for item in (text or "").lower().split(","))
    return list(dict.fromkeys(filter(None, stripped)))


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two collections contain the same rows in any order, with a float tolerance of 1e-9."""

    def sort_rows(rows) -> list[tuple]:
        def sort_key(row: tuple):
            return [repr(value) for value in row if not isinstance(value, float)], [
                f"{value:.6e}" for value in row if isinstance(value, float)
            ]

        return sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=sort_key,
        )

    def values_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows."""
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"got columns {schemas[0]}, expected {schemas[1]}"
    assert_rows(
        *(
            zip(*(column.to_pylist() for column in table.columns))
            for table in (actual, expected)
        )
    )
