"""Tests for the state that write jobs persist on success, on failure and after a restart."""

from datetime import date

import pytest

from reelwright.jobs import ingest, publishing
from reelwright.jobs.daily import DailyLoader
from reelwright.jobs.ingest import LoadReport
from reelwright.jobs.star_schema import StarSchema
from reelwright.jobs.withdrawal import NamedLoads
from reelwright.operators.conform import SchemaViolation
from reelwright.plans import summaries
from reelwright.queries import steps
from reelwright.schema import MOVIE_COLUMNS, MOVIE_TABLE
from reelwright.sources import folders
from reelwright.sources.warehouse import ConnectorTableStore, Warehouse
from tests.awkward import RAW_SCHEMA
from tests.support import assert_rows, make_df, measured, movie

HEADER = "id,release_date,genres,budget,revenue,vote_average\n"
TWO_MOVIES_CSV = (
    HEADER + '1,2001-01-01,"Drama, Crime",100,300,8\nm2,2002-02-02,Drama,,12.7,6\n'
)
# Synthetic extract that is truncated inside a quoted field.
TRUNCATED_CSV = HEADER + '3,2003-03-03,"Drama, Cr'


@pytest.fixture
def deliver(tmp_path):
    def write_extract(name: str, text: str) -> str:
        (tmp_path / name).write_text(text)
        return str(tmp_path / name)

    return write_extract


@pytest.fixture
def snapshot(tmp_path):
    return str(tmp_path / "snapshot")


def collect_published_summaries(table_store):
    return summaries.stack_summaries(publishing.read_summaries(table_store)).collect()


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open the same warehouse location with an empty catalog to simulate a process restart."""
    return Warehouse(warehouse.spark, f"{warehouse.database}_again", warehouse.location)


def test_rerun_duplicates_table_rows_but_not_snapshot_or_summaries(
    spark, warehouse, deliver, snapshot
):
    extract_path = deliver("movies.csv", TWO_MOVIES_CSV)
    assert publishing.ingest_and_analyze(
        warehouse, extract_path, snapshot
    ) == LoadReport(rows_read=2, rows_loaded=2)
    assert_rows(
        warehouse.read("genre_distribution"),
        [("drama", 2, 7.0, 312), ("crime", 1, 8.0, 300)],
    )
    initial_summaries = collect_published_summaries(warehouse)

    warehouse = reopen_warehouse(warehouse)
    publishing.ingest_and_analyze(warehouse, extract_path, snapshot)
    assert_rows(warehouse.read(MOVIE_TABLE), spark.read.parquet(snapshot).collect() * 2)
    assert_rows(collect_published_summaries(warehouse), initial_summaries)


def test_malformed_extract_fails_run_without_changing_outputs(
    spark, warehouse, deliver, snapshot
):
    ingest.ingest_extract(warehouse, deliver("good.csv", TWO_MOVIES_CSV), snapshot)
    with pytest.raises(Exception, match="unclosed quote"):
        publishing.ingest_and_analyze(
            warehouse, deliver("bad.csv", TRUNCATED_CSV), snapshot
        )
    assert (
        warehouse.read(MOVIE_TABLE).count() == spark.read.parquet(snapshot).count() == 2
    )
    assert not warehouse.exists("genre_distribution")


def test_missing_extract_fails_run(warehouse, tmp_path, snapshot):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ingest.ingest_extract(warehouse, str(tmp_path / "absent"), snapshot)


@pytest.mark.parametrize(
    "target", ["", "movies.csv"], ids=["a folder of other files", "another file"]
)
def test_snapshot_does_not_overwrite_unrelated_data(
    warehouse, deliver, tmp_path, target
):
    with pytest.raises(FileExistsError, match="movies.csv"):
        ingest.ingest_extract(
            warehouse, deliver("movies.csv", TWO_MOVIES_CSV), str(tmp_path / target)
        )
    assert (
        tmp_path / "movies.csv"
    ).read_text() == TWO_MOVIES_CSV and not warehouse.exists(MOVIE_TABLE)


def test_load_rejects_entire_snapshot_on_null_id(spark, warehouse, snapshot):
    ingest.append_movies(warehouse, make_df(spark, [movie(1)]))
    ingest.publish_snapshot(
        make_df(spark, [movie(2), movie(None), movie(3)]).repartition(3), snapshot
    )
    with pytest.raises(SchemaViolation):
        ingest.load_snapshot(warehouse, snapshot)
    assert_rows(warehouse.read(MOVIE_TABLE).select("id"), [(1,)])


def test_analyze_removes_stale_summary_rows(spark, warehouse):
    ingest.append_movies(warehouse, make_df(spark, [movie(1)]))
    publishing.analyze(warehouse)
    assert len(collect_published_summaries(warehouse)) == 3
    ingest.append_movies(
        warehouse, make_df(spark, [movie(1, vote_count=99, genres=None)])
    )
    publishing.analyze(warehouse)
    assert collect_published_summaries(warehouse) == []


def test_failed_replace_preserves_existing_table(spark, warehouse):
    warehouse.replace("figures", spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace(
            "figures", spark.range(1).filter("assert_true(id > 0, 'disk full') IS NULL")
        )
    assert warehouse.read("figures").count() == 2


def test_replace_writes_once_and_archives_previous_table(spark, warehouse):
    warehouse.replace("figures", spark.range(100))
    with measured(spark) as metrics:
        warehouse.replace(
            "figures",
            warehouse.read("figures")
            .filter("id < 2")
            .selectExpr("string(id) AS label"),
        )
    assert metrics["outputRecords"] == 2
    assert_rows(warehouse.read("figures"), [("0",), ("1",)])
    assert spark.read.parquet(f"{warehouse.location}/figures.replaced/*").count() == 100


def test_replace_rejects_managed_table(spark, warehouse):
    warehouse.ensure_database()
    spark.range(3).write.saveAsTable(warehouse.qualify("figures"))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.replace("figures", spark.range(1))
    assert warehouse.read("figures").count() == 3


@pytest.mark.parametrize(("renames", "ids"), [(0, [1]), (1, [1, 2]), (2, [1, 2])])
def test_replace_interrupted_at_any_rename_recovers_old_or_new_table(
    spark, warehouse, monkeypatch, renames, ids
):
    original_rename = folders.rename
    allowed_renames = iter(range(renames))

    def rename_or_interrupt(*args):
        if next(allowed_renames, None) is None:
            raise InterruptedError
        original_rename(*args)

    warehouse.replace("figures", spark.range(1, 2))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "rename", rename_or_interrupt)
        warehouse.replace("figures", warehouse.read("figures").union(spark.range(2, 3)))
    for table_store in (warehouse, reopen_warehouse(warehouse)):
        table_store.require_table("figures", spark.range(0).schema)
        assert_rows(table_store.read("figures"), zip(ids))


def test_reload_with_special_characters_in_name_replaces_and_archives_partition(
    spark, warehouse
):
    load_name = "été 10:30/a=b 100%"
    for movie_id in (1, 2):
        NamedLoads(warehouse).append(load_name, make_df(spark, [movie(movie_id)]))
    for table_store in (warehouse, reopen_warehouse(warehouse)):
        assert_rows(
            NamedLoads(table_store)
            .warehouse.read(MOVIE_TABLE)
            .select("id", "load_name"),
            [(2, load_name)],
        )
    assert_rows(
        spark.read.parquet(
            f"{warehouse.location}/_partitions/movie/*.replaced/*"
        ).select("id"),
        [(1,)],
    )


def test_jobs_run_with_orc_connector(spark, tmp_path, deliver, snapshot):
    table_store = ConnectorTableStore(
        spark, "orc", {"path": f"{tmp_path}/orc/{{table}}"}
    )
    for _ in range(2):
        publishing.ingest_and_analyze(
            table_store, deliver("movies.csv", TWO_MOVIES_CSV), snapshot
        )
    assert spark.read.orc(f"{tmp_path}/orc/movie").count() == 4
    assert_rows(
        table_store.read("genre_distribution"),
        [("drama", 2, 7.0, 312), ("crime", 1, 8.0, 300)],
    )


def test_strict_ingest_loads_valid_rows_and_quarantines_invalid_rows(spark, warehouse):
    valid_row = {"id": "1", "budget": "NA", "runtime": "90.5", "adult": "FALSE"}
    invalid_rows = [
        {"id": "NA", "title": "None"},
        {"id": "3", "revenue": "$5", "adult": "no"},
    ]
    raw_df = make_df(spark, [valid_row, valid_row, *invalid_rows], RAW_SCHEMA)
    assert ingest.ingest_strictly(warehouse, raw_df) == LoadReport(
        rows_read=4, rows_loaded=2
    )
    assert_rows(
        warehouse.read(MOVIE_TABLE).select("id", "budget", "runtime", "adult"),
        [(1, None, 90, False)] * 2,
    )
    assert_rows(
        warehouse.read("quarantine").select("id", "title", "revenue", "bad_columns"),
        [("NA", "None", None, ["id"]), ("3", None, "$5", ["revenue", "adult"])],
    )


def test_compaction_keeps_distinct_rows_and_allows_later_appends(
    spark, tmp_path, warehouse
):
    warehouse = Warehouse(spark, warehouse.database, str(tmp_path))
    rows = [movie(1), movie(1, title="x"), movie(1, title="X")]
    rows += [movie(2, release_date=None), movie(3, release_date=date(1999, 1, 1))]
    ingest.append_movies(warehouse, make_df(spark, rows * 3))
    publishing.analyze(warehouse)
    initial_summaries = collect_published_summaries(warehouse)

    for _ in range(2):
        ingest.compact_movies(warehouse)
        assert_rows(
            warehouse.read(MOVIE_TABLE).select(*MOVIE_COLUMNS), make_df(spark, rows)
        )
    partition_dirs = {
        path.split("/")[-2] for path in warehouse.read(MOVIE_TABLE).inputFiles()
    }
    assert partition_dirs == {
        "release_year=1999",
        "release_year=2010",
        "release_year=__HIVE_DEFAULT_PARTITION__",
    }
    publishing.analyze(warehouse)
    assert_rows(collect_published_summaries(warehouse), initial_summaries)

    ingest.append_movies(
        warehouse, make_df(spark, [movie(4, release_date=date(2020, 1, 1))])
    )
    assert_rows(
        warehouse.read(MOVIE_TABLE).filter("release_year = 2020").select("id"), [(4,)]
    )


@pytest.mark.parametrize("release_date", [date(1999, 1, 1), None])
def test_restart_recovers_compacted_table_and_later_appends(
    spark, warehouse, release_date
):
    ingest.append_movies(
        warehouse, make_df(spark, [movie(1, release_date=release_date)] * 3)
    )
    ingest.compact_movies(warehouse)
    ingest.append_movies(
        warehouse, make_df(spark, [movie(2, release_date=release_date)])
    )
    for movie_id in (3, 4):
        warehouse = reopen_warehouse(warehouse)
        ingest.append_movies(warehouse, make_df(spark, [movie(movie_id)]))
    assert_rows(warehouse.read(MOVIE_TABLE).select("id"), [(1,), (2,), (3,), (4,)])
    assert_rows(
        warehouse.read(MOVIE_TABLE).filter("release_year = 2010").select("id"),
        [(3,), (4,)],
    )


def test_daily_loads_resume_after_restart_without_data_loss_or_duplicates(
    warehouse, deliver
):
    day1, day2, day3 = (date(2024, 3, day) for day in (1, 2, 3))
    extracts = {
        day1: deliver("1.csv", TWO_MOVIES_CSV),
        day2: deliver("2.csv", HEADER),
        day3: deliver("3.csv", TRUNCATED_CSV),
    }
    loader = DailyLoader(warehouse)
    with pytest.raises(Exception, match="unclosed quote"):
        loader.run(extracts)
    assert loader.write(day3, deliver("3.csv", TWO_MOVIES_CSV)) == 2
    assert loader.finished() == {day1, day2}

    loader = DailyLoader(reopen_warehouse(warehouse))
    assert loader.run(extracts) == [day3]
    assert loader.run(extracts) == []
    stored_df = loader.warehouse.read(loader.table).select("extract_date", "id")
    assert_rows(stored_df, [(day1, 0), (day1, 1), (day3, 0), (day3, 1)])


def test_release_is_visible_only_after_all_tables_are_written(spark, warehouse):
    def read_published_ids(table_store: Warehouse) -> list[list[int]]:
        return [
            [row.id for row in table_store.read(name).collect()]
            for name in ("left", "right")
        ]

    publishing.ReleasePublisher(warehouse).publish(
        {"left": spark.range(1, 2), "right": spark.range(1, 2)}
    )
    failing_df = spark.range(1).filter("assert_true(id > 0, 'disk full') IS NULL")
    with pytest.raises(Exception, match="disk full"):
        publishing.ReleasePublisher(warehouse).publish(
            {"left": spark.range(2, 3), "right": failing_df}
        )
    assert read_published_ids(warehouse) == [[1], [1]]

    warehouse = reopen_warehouse(warehouse)
    assert (
        publishing.ReleasePublisher(warehouse).publish(
            {"left": spark.range(0), "right": spark.range(3, 4)}
        )
        == 2
    )
    assert read_published_ids(warehouse) == [[], [3]]


def test_failed_audit_blocks_release(spark, warehouse):
    def reject_empty_table(name: str, row_count: int) -> None:
        if not row_count:
            raise ValueError(f"{name} is empty")

    publisher = publishing.ReleasePublisher(warehouse)
    publisher.publish({"figures": spark.range(2)}, audit=reject_empty_table)
    with pytest.raises(ValueError, match="figures is empty"):
        publisher.publish({"figures": spark.range(0)}, audit=reject_empty_table)
    assert warehouse.read("figures").count() == 2


def test_day_is_reloaded_after_failed_audit(warehouse, deliver):
    def fail_audit(day: date, row_count: int) -> None:
        raise ValueError(f"only {row_count} rows on {day}")

    day = date(2024, 3, 1)
    loader = DailyLoader(warehouse)
    with pytest.raises(ValueError, match="only 2 rows on 2024-03-01"):
        loader.run({day: deliver("1.csv", TWO_MOVIES_CSV)}, audit=fail_audit)
    assert loader.run({day: deliver("1.csv", "id\n7\n8\n9")}) == [day]
    assert_rows(warehouse.read(loader.table).select("id"), [(7,), (8,), (9,)])


def test_publish_snapshot_writes_once_and_archives_previous_snapshot(
    spark, tmp_path, snapshot
):
    ingest.publish_snapshot(spark.range(3), snapshot)
    with measured(spark) as metrics:
        ingest.publish_snapshot(spark.range(100), snapshot)
    assert metrics["outputRecords"] == spark.read.parquet(snapshot).count() == 100
    assert spark.read.parquet(f"{snapshot}.replaced/*").count() == 3
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "snapshot",
        "snapshot.replaced",
    ]


def test_conform_schema_rejects_null_id(spark, tmp_path):
    make_df(spark, [movie(1), movie(None)]).write.parquet(
        str(tmp_path / "movie_snapshot.parquet")
    )
    with pytest.raises(SchemaViolation):
        steps.conform_schema(spark, str(tmp_path))


def test_schema_evolution_persists_new_columns_with_arbitrary_names(
    spark, warehouse, deliver
):
    assert ingest.ingest_widening(warehouse, deliver("1.csv", "id\n1")) == []
    extract_path = deliver("2.csv", "file_name,id,a.b `c`\nf,2, x \nNA,2,")
    assert ingest.ingest_widening(warehouse, extract_path) == ["a.b `c`", "file_name"]
    reopened = reopen_warehouse(warehouse)
    assert ingest.ingest_widening(reopened, deliver("3.csv", "id,file_name\n3,g")) == []
    ingest.append_movies(reopened, make_df(spark, [movie(4)]))
    for invalid_csv in ("id,Title\n5,x", "id,new,NEW\n5,x,y", 'id,new\n5,"x'):
        with pytest.raises(Exception, match="only in case|unclosed"):
            ingest.ingest_widening(reopened, deliver("bad.csv", invalid_csv))
    ingest.compact_movies(reopened)
    stored_df = reopened.read(MOVIE_TABLE).drop(*MOVIE_COLUMNS[1:], ingest.RELEASE_YEAR)
    assert_rows(
        stored_df,
        [
            (1, None, None),
            (2, " x ", "f"),
            (2, None, None),
            (3, None, "g"),
            (4, None, None),
        ],
    )


def test_withdraw_preserves_identical_rows_from_other_loads(spark, warehouse):
    NamedLoads(warehouse).append(
        "monday", make_df(spark, [movie(1), movie(1), movie(2)])
    )
    NamedLoads(warehouse).append("tuesday", make_df(spark, [movie(1), movie(3)]))
    reopened = reopen_warehouse(warehouse)
    for _ in range(2):
        NamedLoads(reopened).withdraw("monday")
        assert_rows(
            reopened.read(MOVIE_TABLE).select("id", "load_name"),
            [(1, "tuesday"), (3, "tuesday")],
        )
    with pytest.raises(ValueError, match="withdrawn"):
        NamedLoads(reopen_warehouse(reopened)).append(
            "monday", make_df(spark, [movie(9)])
        )
    assert_rows(
        reopen_warehouse(reopened).read(MOVIE_TABLE), reopened.read(MOVIE_TABLE)
    )
    assert (
        spark.read.parquet(f"{warehouse.location}/movie/load_name=monday").count() == 3
    )


def test_dimension_surrogate_keys_are_stable_across_refreshes(spark, warehouse):
    StarSchema(warehouse).refresh(
        make_df(spark, [movie(1, genres="War, drama,War"), movie(2, genres="Drama")])
    )
    star = StarSchema(reopen_warehouse(warehouse))
    for _ in range(2):
        star.refresh(
            make_df(
                spark,
                [movie(1, genres="Épopée, Zombie, Action"), movie(3, genres=None)],
            )
        )
        expected = [
            (1, "drama", 2),
            (2, "war", None),
            (3, "action", 1),
            (4, "zombie", 1),
            (5, "épopée", 1),
        ]
        assert_rows(star.read().select("member_key", "member", "id"), expected)
