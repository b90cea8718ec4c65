"""Test the physical plan properties that determine how the core jobs scale."""

import random
import re

from reelwright.jobs import ingest
from reelwright.plans import cleaning, estimates, finance, quality, snapshots, summaries
from reelwright.sources.tables import read_table
from tests.support import assert_rows, make_df, measured, movie, settings


def get_executed_plan(df) -> str:
    """Run the query and return its final physical plan, including subqueries but omitting AQE initial plans."""
    df.collect()
    plan_lines, initial_plan_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = re.search(r"[^ :|]|$", line).start()
        if initial_plan_depth is not None and depth > initial_plan_depth:
            continue
        initial_plan_depth = depth if "== Initial Plan ==" in line else None
        plan_lines.append(line)
    return "\n".join(plan_lines)


def test_summaries_scan_and_shuffle_movies_once_and_prune_long_text_columns(
    sample_movies,
):
    plan = get_executed_plan(summaries.yearly_totals(sample_movies))
    (scan_output,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    columns = set(re.findall(r"(\w+)#", scan_output))
    assert columns == {
        "id",
        "vote_count",
        "release_date",
        "genres",
        "budget",
        "revenue",
        "vote_average",
    }
    assert "ReusedExchange" in plan
    assert not re.search("Join|Cartesian|Window|Python", plan)


def test_deduplication_uses_partial_aggregation_before_shuffle(sample_movies):
    plan = get_executed_plan(cleaning.deduplicate_movies(sample_movies))
    assert re.search(r"Exchange hashpartitioning\(id.*\n.*partial_max", plan)


def test_conflict_report_shuffles_long_text_once(spark):
    rng = random.Random(0)
    # Use random overviews so that compression does not hide the shuffle size.
    duplicates = [
        movie(i // 2, overview=rng.randbytes(1000).hex()) for i in range(1000)
    ]
    with measured(spark) as metrics:
        assert (
            len(quality.duplicate_conflicts(make_df(spark, duplicates)).collect())
            == 500
        )
    assert metrics["shuffleWriteBytes"] < 1.25 * sum(
        len(row["overview"]) for row in duplicates
    )


def test_conflict_report_aggregates_exact_duplicates_of_hot_key_before_shuffle(spark):
    rows = [movie(7, runtime=i % 2) for i in range(5000)] + [movie(8)]
    with measured(spark) as metrics:
        assert_rows(
            quality.duplicate_conflicts(make_df(spark, rows)),
            [(7, 5000, 2, "runtime", False)],
        )
    assert metrics["shuffleWriteRecords"] < 100


def test_conflict_report_aggregates_repeated_loads_before_shuffle(spark):
    rows = [movie(i) for i in range(100)] * 50 + [movie(7, title="Night")]
    with measured(spark) as metrics:
        assert_rows(
            quality.duplicate_conflicts(make_df(spark, rows)),
            [(7, 51, 2, "title", False)],
        )
    assert metrics["shuffleWriteRecords"] < len(rows) / 5


def test_rankings_and_samples_apply_window_group_limit_before_shuffle(sample_movies):
    for df in (
        finance.top_earners(sample_movies),
        estimates.scatter_sample(sample_movies),
    ):
        assert re.search(
            r"Exchange hashpartitioning\(genre.*\n.*WindowGroupLimit.*Partial",
            get_executed_plan(df),
        )


def test_snapshot_diff_join_reuses_deduplication_partitioning(
    spark, sample_movies, sample_dir
):
    plan = get_executed_plan(
        snapshots.diff_snapshot(
            sample_movies, read_table(spark, sample_dir, "movie_snapshot")
        )
    )
    assert plan.count("Exchange") == 2


def test_cast_codegen_stays_within_jit_method_size_limit(
    spark, sample_dir, tmp_path, capsys
):
    (tmp_path / "movies.csv").write_text("id\n1")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ingest.cast_movie_columns(
            read_table(spark, sample_dir, "movie_extract")
        ).explain("codegen")
        ingest.read_movies(spark, str(tmp_path)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_small_files_are_split_once_and_parsed_without_shuffle(spark, tmp_path):
    (tmp_path / "movies.csv").write_text("id\n1")
    plan = get_executed_plan(ingest.read_movies(spark, str(tmp_path)))
    assert not re.search("Exchange|Python", plan)
    assert plan.count("regexp_extract_all(ltrim(") == 1
    assert plan.index("Generate") < plan.index("array_position")


def test_filter_on_parsed_columns_does_not_reparse_records(spark, tmp_path):
    (tmp_path / "movies.csv").write_text("id\n1")
    movies = ingest.read_movies(spark, str(tmp_path))
    base_plan, filtered_plan = (
        get_executed_plan(df)
        for df in (movies, movies.filter("id > 0 AND title <> status"))
    )
    assert filtered_plan.count("regexp_extract_all") == base_plan.count(
        "regexp_extract_all"
    )
