"""Test batch and streaming processing of the update feed with late data, duplicate delivery and job restarts."""

import os
from datetime import date, timedelta
from math import inf

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from reelwright.jobs.updates import (
    LiveCatalog,
    LiveGenreTrend,
    MergedSnapshots,
    weekly_batches,
)
from reelwright.operators.conform import SchemaViolation
from reelwright.sources.keyed import KeyedTable
from reelwright.sources.scratch import materialize
from reelwright.sources.warehouse import Warehouse
from reelwright.streaming.ingest import LandingIngest
from reelwright.streaming.replay import drain, replay
from reelwright.streaming.tables import (
    CurrentMovies,
    DailyGenrePopularity,
    GenreDistribution,
    TrendingMovies,
)
from tests.support import (
    UPDATE_SCHEMA,
    assert_rows,
    make_df,
    measured,
    movie,
    update,
    get_task_metrics,
)

EARLY_UPDATES = [
    update(1, 1, hour=10, genres="Newer"),
    update(2, 2, hour=10, removed=True),
    update(3, 3, hour=10, removed=True),
    update(9, 4, hour=10, genres="Greater id"),
    update(4, 99, hour=10, removed=True),
]
LATE_UPDATES = [
    update(5, 1, hour=5, genres="Older"),
    update(6, 2, hour=5, genres="Older than its removal"),
    update(7, 3, hour=20, genres="Revived"),
    update(8, 4, hour=10, genres="Smaller id"),
    EARLY_UPDATES[0],
]
EXPECTED_ROWS = [(1, "Newer"), (3, "Revived"), (4, "Greater id")]


def create_update_dfs(spark, *batches):
    return [make_df(spark, batch, UPDATE_SCHEMA) for batch in batches]


def inject_failure_after(monkeypatch, target, method_name: str) -> None:
    """Patch a method so that its next call completes and then raises, simulating a crash right after it."""
    original = getattr(target, method_name)

    def call_then_fail(*args, **kwargs):
        monkeypatch.setattr(target, method_name, original)
        original(*args, **kwargs)
        raise InterruptedError("stopped")

    monkeypatch.setattr(target, method_name, call_then_fail)


def test_weeks_start_on_monday_in_utc(spark):
    hours = {1: -0.001, 2: 0, 3: 167.999, 4: 168, 5: -500_000}
    (feed_df,) = create_update_dfs(
        spark, [update(i, i, hour=hour) for i, hour in hours.items()]
    )
    assert [
        sorted(row.id for row in batch.collect()) for batch in weekly_batches(feed_df)
    ] == [[5], [1], [2, 3], [4]]


def test_catalog_keeps_latest_update_regardless_of_batch_order(spark, tmp_path):
    for batch_df in create_update_dfs(
        spark, EARLY_UPDATES, LATE_UPDATES, EARLY_UPDATES
    ):
        catalog = LiveCatalog(spark, str(tmp_path))
        catalog.start_from(
            make_df(spark, [movie(1), movie(2), movie(5, genres="Untouched")])
        )
        catalog.apply(batch_df)
    assert_rows(
        catalog.read().select("id", "genres"), [*EXPECTED_ROWS, (5, "Untouched")]
    )


def test_snapshot_merge_replaces_whole_rows_and_keeps_unmatched_movies(spark, tmp_path):
    table = MergedSnapshots(spark, str(tmp_path))
    table.merge(make_df(spark, [movie(1), movie(2)]))
    for _ in range(3):
        table.merge(make_df(spark, [movie(2, vote_count=1, genres=None), movie(3)]))
        assert_rows(
            table.read().select("id", "genres"), [(1, "Drama"), (2, None), (3, "Drama")]
        )
    with pytest.raises(SchemaViolation):
        table.merge(make_df(spark, [movie(None)]))


def test_live_trend_fully_retracts_movies_after_interrupted_batch(
    spark, tmp_path, monkeypatch
):
    trend = LiveGenreTrend(spark, str(tmp_path))
    ratings = {1: 0.1, 2: inf, 3: 1e300, 4: 0.0}
    dramas = [
        movie(movie_id, vote_average=rating) for movie_id, rating in ratings.items()
    ]
    trend.start_from(make_df(spark, [*dramas, movie(5, genres="War")]))
    initial_rows = [(2010, "drama", 4, inf, 800), (2010, "war", 1, 6.0, 200)]
    assert_rows(trend.read(), initial_rows)

    moved = update(
        3, 5, hour=1, release_date=date(2011, 1, 1), vote_average=None, revenue=None
    )
    (batch_df,) = create_update_dfs(
        spark,
        [update(1, 2, hour=1, removed=True), update(2, 3, hour=1, removed=True), moved],
    )
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", lambda *_: None)
        trend.apply(batch_df)
    assert_rows(trend.read(), initial_rows)
    for _ in range(2):
        trend.apply(batch_df)
        assert_rows(
            trend.read(), [(2010, "drama", 2, 0.1, 400), (2011, "drama", 1, None, 0)]
        )


def test_current_movies_stream_preserves_deletes_across_restarts(spark, tmp_path):
    job = CurrentMovies(spark, str(tmp_path))
    replay(create_update_dfs(spark, EARLY_UPDATES, LATE_UPDATES), job.follow)
    assert job.catalog.table.version == 2
    assert_rows(job.read().select("id", "genres"), EXPECTED_ROWS)


def test_published_summary_drops_genre_with_no_remaining_movies(
    spark, tmp_path, warehouse
):
    job = GenreDistribution(warehouse, str(tmp_path))

    def generate_batches():
        yield make_df(spark, [movie(1, genres="War"), movie(2, revenue=0)])
        assert_rows(job.read(), [("war", 1, 6.0, 200), ("drama", 1, 6.0, 200)])
        yield make_df(
            spark,
            [
                movie(1, genres="Crime", vote_count=11, revenue=500),
                movie(2, vote_count=9, genres="War"),
            ],
        )

    replay(generate_batches(), job.follow)
    assert_rows(job.read(), [("crime", 1, 6.0, 500), ("drama", 1, 6.0, 500)])


def test_daily_popularity_counts_once_despite_redelivery_and_mid_batch_failure(
    spark, tmp_path, monkeypatch
):
    job = DailyGenrePopularity(spark, str(tmp_path / "job"))
    feed_dir = str(tmp_path / "feed")
    on_time = update(1, 1, hour=1, delay=24, popularity=1.0)
    first_df, second_df = create_update_dfs(
        spark, [on_time], [on_time, update(2, 1, hour=23, delay=500, popularity=3.0)]
    )

    def run_stream():
        drain(job.follow(spark.readStream.schema(first_df.schema).parquet(feed_dir)))

    first_df.write.parquet(feed_dir)
    run_stream()
    second_df.write.mode("append").parquet(feed_dir)
    inject_failure_after(monkeypatch, KeyedTable, "upsert")
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_stream()
    run_stream()
    assert_rows(job.read(), [(date(2024, 3, 4), "drama", 2, 1, 2.0, 3.0)])


def test_late_update_can_remove_movie_from_trending_ranking(spark, tmp_path):
    job = TrendingMovies(spark, str(tmp_path), window_days=2, places=1)
    votes = [(1, 30, 0), (1, 31, 50), (2, 50, 0), (2, 51, 7)]
    updates = [
        update(i, movie_id, hour=hour, vote_count=count)
        for i, (movie_id, hour, count) in enumerate(votes)
    ]
    monday, tuesday, wednesday = (
        date(2024, 3, 4) + timedelta(days) for days in range(3)
    )

    def generate_batches():
        yield from create_update_dfs(spark, updates)
        assert_rows(
            job.read(), [(monday, 1, 1, 50), (tuesday, 1, 1, 50), (wednesday, 1, 2, 7)]
        )
        yield from create_update_dfs(
            spark, [update(9, 1, hour=25, delay=900, vote_count=60)]
        )

    replay(generate_batches(), job.follow)
    assert_rows(job.read(), [(tuesday, 1, 2, 7), (wednesday, 1, 2, 7)])


def test_landing_files_are_ingested_exactly_once_despite_mid_batch_failure(
    tmp_path, warehouse, monkeypatch
):
    job = LandingIngest(warehouse, str(tmp_path / "progress"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "first [1].csv").write_text("id,title\n1,a\n1,a\n")
    drain(job.follow(str(landing_dir)))
    (landing_dir / "second.csv").write_text("title,id\nb,2\n")
    inject_failure_after(monkeypatch, Warehouse, "replace_partition")
    with pytest.raises(StreamingQueryException, match="stopped"):
        drain(job.follow(str(landing_dir)))
    (landing_dir / "third.csv").write_text("id\n3")
    # A file that is moved into place keeps its old modification time.
    os.utime(landing_dir / "third.csv", (1e9, 1e9))
    drain(job.follow(str(landing_dir)))
    expected = [("first [1].csv", 1, "a")] * 2 + [
        ("second.csv", 2, "b"),
        ("third.csv", 3, None),
    ]
    assert_rows(job.read().select("file_name", "id", "title"), expected)


def test_landing_ingest_keeps_driver_result_size_small_per_file(
    spark, tmp_path, warehouse
):
    job = LandingIngest(warehouse, str(tmp_path / "progress"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    files = [(f"{movie_id}.csv", movie_id) for movie_id in range(400)]
    for name, movie_id in files:
        (landing_dir / name).write_text(f"id\n{movie_id}\n")
    query = job.follow(str(landing_dir)).trigger(availableNow=True).start()
    query.awaitTermination()
    assert (
        0 < get_task_metrics(spark, str(query.runId))["resultSize"] < 3000 * len(files)
    )
    assert_rows(job.read().select("file_name", "id"), files)


def test_single_update_avoids_full_catalog_scan(spark, tmp_path):
    trend = LiveGenreTrend(spark, str(tmp_path))
    trend.start_from(
        make_df(spark, [movie(0)]).withColumn(
            "id", expr("explode(sequence(1L, 100000L))")
        )
    )
    with measured(spark) as metrics:
        trend.apply(
            make_df(spark, [update(1, 54_321, hour=1, genres="War")], UPDATE_SCHEMA)
        )
    assert metrics["inputRecords"] < 5000
    assert_rows(
        trend.read().select("genre", "movie_count"), [("drama", 99_999), ("war", 1)]
    )


def test_refresh_for_new_day_avoids_full_history_scan(spark, tmp_path):
    history_df = make_df(
        spark, [update(day, 0, hour=24 * day) for day in range(400)], UPDATE_SCHEMA
    )
    history_df = history_df.withColumn("id", expr("explode(sequence(1L, 400L))"))
    latest_df = make_df(
        spark, [update(999, 7, hour=24 * 400, vote_count=15)], UPDATE_SCHEMA
    )
    job = TrendingMovies(spark, str(tmp_path))
    rows_read = []

    def refresh_and_measure(changed_df):
        changed_df = materialize(changed_df)
        with measured(spark) as metrics:
            TrendingMovies._refresh(job, changed_df)
        rows_read.append(metrics["inputRecords"])

    job._refresh = refresh_and_measure
    replay([history_df, latest_df], job.follow, job.input_columns)
    assert rows_read[0] >= 160_000 and rows_read[1] < 16_000
    assert_rows(job.read().select("place", "id", "vote_gain"), [(1, 7, 5)] * 6)
