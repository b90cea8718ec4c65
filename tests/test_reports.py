"""Test the duplicate, delivery and company reports on small synthetic datasets with hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.functions import lit, timestamp_diff
from pyspark.sql.types import StructType

from reelwright.plans import (
    cleaning,
    deliveries,
    history,
    listings,
    producers,
    quality,
    reception,
    snapshots,
    trends,
)
from reelwright.schema import MOVIE_SCHEMA
from tests.support import (
    FIRST_MONDAY,
    UPDATE_SCHEMA,
    assert_rows,
    make_df,
    movie,
    update,
)


def test_missing_values_are_filled_from_highest_ranked_populated_duplicate(spark):
    rows = [
        movie(1, vote_count=30, genres=None, budget=0, revenue=7),
        movie(1, vote_count=20, genres="Better", budget=None),
        movie(1, vote_count=10, genres="Worse", budget=55),
        movie(2, genres=None, budget=0),
    ]
    merged_df = cleaning.coalesce_duplicates(
        make_df(spark, rows), ["genres", "budget", "revenue"]
    )
    assert_rows(
        merged_df, [(1, "Better", 55, 7, "genres,budget"), (2, None, 0, 200, "")]
    )


@pytest.mark.parametrize("loners", [0, 1000], ids=["hot ids", "ordinary ids"])
def test_duplicates_are_compared_exactly_regardless_of_skew(spark, loners):
    duplicates = [
        *[movie(1, title=None)] * 3,
        *(movie(2, title=title) for title in (None, "", None)),
        *(
            movie(3, title=title, status=title)
            for title in ("Night", "night", "Night ", "Night")
        ),
        *(movie(4, popularity=float("nan"), vote_average=zero) for zero in (0.0, -0.0)),
        *(
            movie(5, popularity=popularity)
            for popularity in (float("nan"), None, float("nan"))
        ),
        movie(6, title="Night"),
        movie(6, tagline="Night"),
        movie(0),
        movie(0, release_date=date(2024, 1, 1)),
        movie(None),
        movie(None, genres=None),
    ]
    assert_rows(
        quality.duplicate_conflicts(
            make_df(spark, duplicates + [movie(100 + i) for i in range(loners)])
        ),
        [
            (2, 3, 2, "title", False),
            (3, 4, 3, "title,status", False),
            (5, 3, 2, "popularity", False),
            (6, 2, 2, "title,tagline", False),
            (0, 2, 2, "release_date", True),
            (None, 2, 2, "genres", True),
        ],
    )


def test_relisted_movie_is_counted_once_with_max_revenue(spark):
    rows = [
        movie(1, title="Long Night", revenue=300),
        movie(2, title="long night ", imdb_id="zz1", revenue=0),
        movie(3, imdb_id="ZZ1", revenue=310),
        movie(4, revenue=5),
    ]
    assert_rows(
        listings.relisting_impact(make_df(spark, rows)), [("drama", 4, 2, 615, 315)]
    )


def test_snapshot_can_change_metrics_of_genres_it_does_not_contain(spark):
    movies_df = make_df(spark, [movie(1, genres="War"), movie(2, revenue=0)])
    snapshot_df = make_df(spark, [movie(1, genres="Crime", vote_count=11, revenue=300)])
    assert_rows(
        snapshots.summary_impact(movies_df, snapshot_df)
        .filter("figure = 'total_revenue'")
        .drop("figure"),
        [
            ("war", 200.0, None, None),
            ("crime", None, 300.0, None),
            ("drama", 200.0, 300.0, 0.5),
        ],
    )


def test_daily_churn_compares_consecutive_extracts(spark):
    days = [date(2024, 3, day) for day in (1, 2, 5, 6)]
    extracts = [
        [movie(1), movie(2, title="x"), movie(3)],
        [movie(1), movie(1), movie(2, tagline="x"), movie(4)],
        [],
        [movie(1)],
    ]
    records = [
        row | {"extract_date": day} for day, rows in zip(days, extracts) for row in rows
    ]
    churn = deliveries.daily_churn(
        make_df(
            spark, records, StructType([*MOVIE_SCHEMA]).add("extract_date", "date")
        ),
        days,
    )
    expected_counts = [
        (3, 3, 0, 0, 0),
        (4, 1, 1, 1, 1),
        (0, 0, 0, 0, 3),
        (1, 1, 0, 0, 0),
    ]
    assert_rows(churn, [(day, *row) for day, row in zip(days, expected_counts)])


def test_update_is_stale_only_if_newer_update_for_same_movie_arrived_first(
    spark, any_scale
):
    stale_update = update(2, 1, hour=1, delay=30)
    late_update = update(3, 2, hour=1, delay=24)
    feed_df = make_df(
        spark,
        [update(1, 1, hour=2, delay=1), stale_update, stale_update, late_update],
        UPDATE_SCHEMA,
    )
    expected = [
        (date(2024, 3, 4), 1, 0, 0, 0, 0, 1.0),
        (date(2024, 3, 5), 2, 1, 2, 1, 1, 30.0),
    ]
    assert_rows(deliveries.feed_health(feed_df), expected)


def test_edit_counts_as_reverted_only_if_next_change_undoes_it_exactly(
    spark, any_scale
):
    changes = [
        {},
        {"budget": 1},
        {"budget": 1, "vote_count": 99},
        {},
        {"removed": True},
        {},
        {"genres": "War"},
    ]
    changes += [{"removed": True}, {}]
    feed_df = make_df(
        spark,
        [update(hour, 1, hour, **change) for hour, change in enumerate(changes)],
        UPDATE_SCHEMA,
    )
    hours = {
        name: timestamp_diff("HOUR", lit(FIRST_MONDAY), name)
        for name in ("made_at", "undone_at")
    }
    assert_rows(
        history.reverted_edits(feed_df).withColumns(hours),
        [(1, 1, 3, False, "budget"), (1, 4, 5, True, None)],
    )


def test_track_record_excludes_same_day_and_later_releases(spark, any_scale):
    releases = [(2000, 200), (2000, 200), (2001, 50), (2002, 50), (2003, 400)]
    rows = [
        movie(
            i,
            release_date=date(year, 5, 5),
            revenue=revenue,
            production_companies="Acme, ACME",
        )
        for i, (year, revenue) in enumerate(releases)
    ]
    expected = [
        (0, "none", 2, 1.0, 1.0),
        (1, "good", 2, 0.0, -0.5),
        (1, "poor", 1, 1.0, 3.0),
    ]
    assert_rows(producers.track_records(make_df(spark, [*rows, movie(9)])), expected)


def test_movie_with_single_perfect_vote_does_not_rank_first(spark):
    ratings = [(1, 10.0), (950, 9.0), (950, 2.0), (950, 65.0), (0, 9.9)]
    movies_df = make_df(
        spark,
        [
            movie(i, vote_count=n, vote_average=rating)
            for i, (n, rating) in enumerate(ratings)
        ],
    )
    top_rated_df = reception.best_rated(movies_df, count=2).select(
        "place", "id", "adjusted_rating"
    )
    assert_rows(top_rated_df, [(1, 1, 8.9), (2, 0, 360 / 51)])


def test_release_crowding_counts_competing_releases_within_one_week(spark):
    days = [
        date(2010, 6, 1),
        date(2010, 6, 8),
        date(2010, 6, 16),
        date(2010, 1, 1),
        date(2015, 6, 1),
    ]
    movies_df = make_df(
        spark,
        [movie(i, release_date=day, revenue=100 * i) for i, day in enumerate(days)],
    )
    expected = [
        ("crowded", 2, 1.0, 1, 0.0),
        ("quiet", 1, 0.0, 1, 1.0),
        ("usual", 1, 0.0, 1, 3.0),
    ]
    assert_rows(trends.release_crowding(movies_df).drop("genre"), expected)


def test_revenue_growth_components_sum_to_total_growth(spark):
    revenues = [
        (2010, 100),
        (2010, 0),
        (2011, 150),
        (2011, 150),
        (2011, 150),
        (2011, None),
        (2013, 1),
    ]
    rows = [
        movie(i, release_date=date(year, 5, 5), revenue=revenue)
        for i, (year, revenue) in enumerate(revenues)
    ]
    assert_rows(
        trends.revenue_growth_sources(make_df(spark, rows)),
        [(2011, "drama", 350, 100.0, 100.0, 150.0)],
    )
