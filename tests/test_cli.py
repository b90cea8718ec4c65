"""End-to-end CLI tests. Each command starts with an empty catalog, as if a scheduler ran it in a new process."""

from datetime import date
from uuid import uuid4

import pytest

from reelwright.cli import main
from tests.support import UPDATE_SCHEMA, assert_rows, make_df, movie, update

# Synthetic test data. The second id is intentionally malformed.
TWO_MOVIES_CSV = (
    "id,release_date,genres,budget,revenue,vote_average\n"
    '1,2001-01-01,"Drama, Crime",100,300,8\n'
    "m2,2002-02-02,Drama,,12.7,6\n"
)


@pytest.fixture
def run(spark, tmp_path):
    """Seed ``tmp_path`` with one extract and return a CLI runner whose keyword options are paths relative to it."""
    (tmp_path / "landing/2024-03-01").mkdir(parents=True)
    (tmp_path / "landing/2024-03-01/movies.csv").write_text(TWO_MOVIES_CSV)

    def run_command(*args: str, **paths: str) -> None:
        options = [f"--{name}={tmp_path / path}" for name, path in paths.items()]
        main(
            [
                *args,
                *options,
                *([f"--database=d{uuid4().hex}"] if "warehouse" in paths else []),
            ]
        )

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda path: spark.read.parquet(str(tmp_path / path))


def test_ingest_and_analysis(run, stored):
    with pytest.raises(FileNotFoundError):
        run("analyze", warehouse="tables")
    run("run", extract="landing/*", snapshot="snapshot", warehouse="tables")
    run("load-snapshot", snapshot="snapshot", warehouse="tables")
    run("analyze", "--latest-year=2001", warehouse="tables")
    assert stored("tables/movie").count() == 4
    assert_rows(stored("tables/average_roi_by_genre"), [("drama", 2.0), ("crime", 2.0)])


def test_ingest_and_analysis_with_connector(spark, run, tmp_path):
    connector_args = (
        "--connector=orc",
        "--option",
        "path",
        f"{tmp_path}/orc/{{table}}",
    )
    run("ingest", *connector_args, extract="landing/*", snapshot="snapshot")
    run("analyze", *connector_args)
    assert_rows(
        spark.read.orc(f"{tmp_path}/orc/genre_distribution"),
        [("drama", 2, 7.0, 312), ("crime", 1, 8.0, 300)],
    )


def test_compaction_and_releases(run, stored):
    for _ in range(2):
        run("ingest", extract="landing/*", snapshot="snapshot", warehouse="tables")
        run("compact", warehouse="tables")
        run("release", warehouse="tables")
    assert stored("tables/movie_000002_*/*").count() == 2
    released_df = stored("tables/released/genre_distribution_by_release").filter(
        "genre = 'drama'"
    )
    assert_rows(released_df.select("release", "movie_count"), [(1, 2), (2, 2)])


def test_extract_validation_and_strict_ingest(run, stored, capsys):
    with pytest.raises(SystemExit, match="irregular files: 1"):
        run("check-extract", extract="landing/*")
    assert "adult,backdrop_path" in capsys.readouterr().out
    run("ingest-strictly", extract="landing/*", warehouse="tables")
    assert_rows(stored("tables/movie").select("id"), [(1,)])
    assert_rows(
        stored("tables/quarantine").select("file_name", "id", "bad_columns"),
        [("movies.csv", "m2", ["id"])],
    )


def test_incremental_loads_are_idempotent(run, stored):
    with pytest.raises(FileNotFoundError):
        run("load-days", landing="mistyped", warehouse="tables")
    for _ in range(2):
        run("load-days", landing="landing", warehouse="tables")
        run(
            "follow-landing",
            landing="landing/2024-03-01",
            state="progress",
            warehouse="tables",
        )
    assert_rows(
        stored("tables/movie_by_extract_date").select("extract_date"),
        [(date(2024, 3, 1),)] * 2,
    )
    assert_rows(stored("tables/landed_movie").select("id"), [(0,), (1,)])


def test_incremental_summary_refresh_and_snapshot_merge(spark, run, stored, tmp_path):
    for day, genres in enumerate(["War", "Crime"]):
        make_df(spark, [movie(1, genres=genres, vote_count=day + 1)]).write.parquet(
            str(tmp_path / f"snapshot{day}")
        )
        run("load-snapshot", snapshot=f"snapshot{day}", warehouse="tables")
        run("follow-loads", state="summary", warehouse="tables")
        run(
            "merge-snapshot",
            snapshot=f"snapshot{day}",
            state="merged",
            output=f"export{day}",
        )
        assert_rows(
            stored("tables/genre_distribution").select("genre"), [(genres.lower(),)]
        )
        assert_rows(stored(f"export{day}").select("genres"), [(genres,)])


def test_incremental_summary_refresh_continues_after_compaction(
    spark, run, stored, tmp_path
):
    run("ingest", extract="landing/*", snapshot="snapshot", warehouse="tables")
    run("follow-loads", state="summary", warehouse="tables")
    run("compact", warehouse="tables")
    make_df(spark, [movie(9, genres="War")]).write.parquet(str(tmp_path / "later"))
    run("load-snapshot", snapshot="later", warehouse="tables")
    run("follow-loads", state="summary", warehouse="tables")
    counts_df = stored("tables/genre_distribution").select("genre", "movie_count")
    assert_rows(counts_df, [("drama", 2), ("crime", 1), ("war", 1)])


def test_update_feed_is_applied_to_downstream_tables(spark, run, stored, tmp_path):
    updates = [update(1, 1, hour=1, removed=True), update(2, 5, hour=2, popularity=4.0)]
    make_df(spark, updates, UPDATE_SCHEMA).write.parquet(str(tmp_path / "feed"))
    run("ingest", extract="landing/*", snapshot="snapshot", warehouse="tables")
    run(
        "apply-updates",
        "movies",
        updates="feed",
        state="current",
        warehouse="tables",
        output="movies",
    )
    assert_rows(stored("movies").select("id"), [(0,), (5,)])
    run(
        "apply-updates",
        "genre-trend",
        updates="feed",
        state="sums",
        warehouse="tables",
        output="trend",
    )
    assert_rows(
        stored("trend"), [(2002, "drama", 1, 6.0, 12), (2010, "drama", 1, 6.0, 200)]
    )
    run(
        "follow-updates",
        "genre-popularity",
        updates="feed",
        state="popularity",
        output="days",
    )
    assert_rows(stored("days"), [(date(2024, 3, 4), "drama", 1, 0, 4.0, 4.0)])


def test_query_list_and_describe_commands(run, stored, sample_dir, capsys):
    run("query", "cleaning_funnel", data=sample_dir, output="funnel")
    assert stored("funnel").count() == 8
    run("list")
    assert "genre_distribution" in capsys.readouterr().out
    run("describe", "dedup_movies")
    assert "most votes" in capsys.readouterr().out


def test_named_loads_schema_evolution_and_star_schema(run, stored, tmp_path):
    (tmp_path / "late.csv").write_text(
        "id,release_date,genres,mood\n3,03/04/2020,War,grim\n"
    )
    run("ingest-named", "--load=early", extract="landing/*", warehouse="named")
    run(
        "ingest-named",
        "--load=late",
        "--dates",
        "yyyy",
        "dd/MM/yyyy",
        extract="late.csv",
        warehouse="named",
    )
    run("withdraw", "--load=early", warehouse="named")
    assert_rows(
        stored("named/time_trend_analysis").select("year", "genre"), [(2020, "war")]
    )
    run("ingest-widening", extract="late.csv", warehouse="wide")
    assert_rows(stored("wide/movie").select("release_date", "mood"), [(None, "grim")])
    run("refresh-star", snapshot="wide/movie", warehouse="wide")
    assert_rows(stored("wide/star_member"), [("genres", 1, "war")])
