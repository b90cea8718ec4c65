"""Test writes when tasks fail after producing their output (e.g. on executor loss) or the whole job is killed."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelwright.jobs.ingest import append_movies
from reelwright.schema import MOVIE_TABLE
from reelwright.sources.extracts import read_documents
from reelwright.sources.landing import land_files
from reelwright.sources.scratch import store
from reelwright.sources.warehouse import Warehouse
from tests.support import assert_rows, make_df, movie


@pytest.fixture
def dying_once(spark, tmp_path):
    """Yield a DataFrame wrapper that makes each task's first attempt fail after emitting all of its rows."""
    failure_marker = tmp_path / "a task has died"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise ConnectionError("executor lost")

    def inject_task_failure(df: DataFrame) -> DataFrame:
        return df.repartition(3).mapInArrow(fail_first_attempt, df.schema)

    yield inject_task_failure
    assert failure_marker.exists()


def test_append_writes_and_counts_each_row_exactly_once(spark, warehouse, dying_once):
    movies_df = make_df(spark, [movie(i) for i in range(30)])
    assert append_movies(warehouse, dying_once(movies_df)) == 30
    assert_rows(warehouse.read(MOVIE_TABLE), movies_df)


def test_stored_table_metrics_exclude_failed_attempts(spark, dying_once):
    stored = store(dying_once(spark.range(100)), total=F.sum("id"))
    assert (stored.row_count, stored.metrics["total"], stored.rows.count()) == (
        100,
        4950,
        100,
    )


def test_land_files_writes_complete_files_exactly_once(spark, tmp_path, dying_once):
    files_df = make_df(
        spark,
        [(f"{i}.csv", f"id\n{i}") for i in range(9)],
        "file_name string, csv_text string",
    )
    land_files(dying_once(files_df), str(tmp_path / "landing"))
    assert_rows(read_documents(spark, str(tmp_path / "landing")), files_df)


@pytest.mark.parametrize("write", ["append", "replace_partition"])
def test_write_does_not_commit_task_output_from_killed_job(
    spark, tmp_path, warehouse, write
):
    warehouse = Warehouse(spark, warehouse.database, str(tmp_path))
    df = spark.range(3).withColumn("day", lit(1))
    warehouse.ensure_table("loads", df.schema, partition_by=["day"])
    spark.range(3).write.parquet(
        f"{tmp_path}/loads/_temporary/0/task_202403010000_0001_m_000000/day=1"
    )
    if write == "append":
        warehouse.append("loads", df)
    else:
        warehouse.replace_partition("loads", df, "day", 1)
    assert_rows(warehouse.read("loads"), df)
