"""Test the analytical queries on a five-movie catalog against hand-computed results.

The data includes ties (movies 1 and 3 have the same budget), missing values (movies 4 and 5) and constant columns
(runtime, genre B's budget and, after imputation, genre C's revenue). The means used for imputation are 200 for budget,
300 for revenue and 7 for rating.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import sqrt

import pytest
from pyspark.sql.functions import unix_seconds

from reelwright.queries import all_queries
from tests.awkward import write_data_folder
from tests.support import FIRST_MONDAY, assert_rows, movie, update

MOVIE_FIELDS = (
    "release_date",
    "genres",
    "budget",
    "revenue",
    "vote_count",
    "vote_average",
    "popularity",
)
MOVIE_ROWS = [
    (date(2000, 1, 1), "A, B", 100, 300, 10, 6.0, 2.0),
    (date(2000, 6, 1), "A", 200, 100, 30, 8.0, 0.0),
    (date(2001, 6, 1), "A, B", 100, 500, 10, 7.0, None),
    (date(2001, 6, 1), "C", 400, 0, 10, 0.0, None),
    (date(1999, 6, 1), "C", None, 300, 10, 7.0, 4.0),
]
TABLES = {
    "movie": [
        movie(i, **dict(zip(MOVIE_FIELDS, values)))
        for i, values in enumerate(MOVIE_ROWS, 1)
    ],
    "movie_snapshot": [
        movie(1, budget=100.9, revenue=300),
        movie(6, budget=400.0, revenue=900, vote_count=0),
    ],
    "movie_updates": [
        update(1, 2, hour=1, genres="B", revenue=50),
        *[update(2, 2, hour=1, genres="C", revenue=None)] * 2,
        update(3, 2, hour=2, genres="C", revenue=None, vote_count=99),
        update(4, 2, hour=30, removed=True),
        update(5, 2, hour=50, genres="C", revenue=None),
    ],
}
# Maps each query name to (filter condition, expected rows).
WORKED_EXAMPLES = {
    "budget_revenue_relation": (
        "true",
        [
            ("a", 3, -3.0, 700.0, -sqrt(3) / 2),
            ("b", 2, None, None, None),
            ("c", 2, 0.0, 300.0, None),
        ],
    ),
    "genre_popularity": (
        "true",
        [
            (1999, "c", 1, 4.0),
            (2000, "a", 2, 1.0),
            (2000, "b", 1, 2.0),
            *((2001, genre, 1, None) for genre in "abc"),
        ],
    ),
    "genre_year_over_year": (
        "year <= 2002",
        [
            (2000, "a", 2, 400, None, None, 2.0, 1),
            (2000, "b", 1, 300, None, None, 1.0, 2),
            (2000, "c", 0, 0, None, None, 0.0, 3),
            (2001, "a", 1, 500, -0.5, 0.25, 1.5, 1),
            (2001, "b", 1, 500, 0.0, 2 / 3, 1.0, 1),
            (2001, "c", 1, 300, None, None, 0.5, 1),
            (2002, "a", 0, 0, -1.0, -1.0, 1.0, 1),
            (2002, "b", 0, 0, -1.0, -1.0, 2 / 3, 1),
            (2002, "c", 0, 0, -1.0, -1.0, 1 / 3, 1),
        ],
    ),
    "genre_share_by_year": (
        "true",
        [
            (1999, "c", 1.0, 300.0, 1.0, 1.0),
            (2000, "a", 1.5, 250.0, 0.75, 0.625),
            (2000, "b", 0.5, 150.0, 0.25, 0.375),
            (2001, "a", 0.5, 250.0, 0.25, 0.3125),
            (2001, "b", 0.5, 250.0, 0.25, 0.3125),
            (2001, "c", 1.0, 300.0, 0.5, 0.375),
        ],
    ),
    "genre_period_rollup": (
        "period_type = 'all' OR (period_type = 'decade' AND period_start = 2000)",
        [
            ("decade", 2000, "a", 3, 7.0, 900),
            ("decade", 2000, "b", 2, 6.5, 800),
            ("decade", 2000, "c", 1, 7.0, 300),
            ("decade", 2000, None, 4, 7.0, 1200),
            ("all", None, "a", 3, 7.0, 900),
            ("all", None, "b", 2, 6.5, 800),
            ("all", None, "c", 2, 7.0, 600),
            ("all", None, None, 5, 7.0, 1500),
        ],
    ),
    "release_month_seasonality": (
        "true",
        [
            ("a", 1, 1, 1 / 3, 300.0, 1.0),
            ("a", 6, 2, 2 / 3, 300.0, 1.0),
            ("b", 1, 1, 0.5, 300.0, 0.75),
            ("b", 6, 1, 0.5, 500.0, 1.25),
            ("c", 6, 2, 1.0, 300.0, 1.0),
        ],
    ),
    "genre_reception": (
        "true",
        [
            ("a", 2000, 3, 50, 7.0, 7.4, 7.0),
            ("b", 2000, 2, 20, 6.5, 6.5, 6.5),
            ("c", 1990, 1, 10, 7.0, 7.0, 7.0),
        ],
    ),
    "genre_cooccurrence": ("true", [("a", "b", 2, 5 / 3, 6.5, 800)]),
    "frequent_genre_sets": ("true", [("a", 1, 3, 0.6)]),
    "roi_spread_by_genre": (
        "true",
        [("a", 3, 0.75, 2.0, 3.0, 1.25, 2 / 3), ("b", 2, 2.5, 3.0, 3.5, 3.0, 1.0)],
    ),
    "roi_by_budget_decile": (
        "true",
        [
            ("a", 1, 2, 100, 100, 400.0, 3.0),
            ("a", 7, 1, 200, 200, 100.0, -0.5),
            ("b", 1, 2, 100, 100, 400.0, 3.0),
        ],
    ),
    "revenue_concentration": (
        "true",
        [
            ("a", 3, 900, 8 / 27, 5 / 9, 1),
            ("b", 2, 800, 0.125, 0.625, 1),
            ("c", 1, 300, 0.0, 1.0, 1),
        ],
    ),
    "measure_correlations": (
        "measure_a = 'budget'",
        [
            ("budget", "revenue", 3, -sqrt(3) / 2, -sqrt(3) / 2),
            ("budget", "runtime", 4, None, None),
            ("budget", "vote_count", 4, 0.0, 1 / sqrt(13.5)),
            ("budget", "vote_average", 3, sqrt(3) / 2, sqrt(3) / 2),
            ("budget", "popularity", 1, None, None),
        ],
    ),
    "snapshot_drift": (
        "true",
        [
            ("budget", 4, 2, 200.0, 250.0, 0.25),
            ("revenue", 4, 2, 300.0, 600.0, 0.5),
            ("runtime", 5, 2, 100.0, 100.0, 0.0),
            ("vote_count", 5, 1, 14.0, 10.0, 0.2),
            ("vote_average", 4, 2, 7.0, 6.0, 0.75),
            ("popularity", 2, 0, 3.0, None, None),
        ],
    ),
    "genre_totals_as_of": (
        "true",
        [
            *(
                (date(2024, 3, day), genre, 2, 20, 800)
                for day in (4, 5, 6)
                for genre in "ab"
            ),
            (date(2024, 3, 4), "c", 3, 119, 300),
            (date(2024, 3, 5), "c", 2, 20, 300),
            (date(2024, 3, 6), "c", 3, 30, 300),
        ],
    ),
    "impute_by_peer_group": (
        "id >= 3",
        [
            (3, 100, "reported", 500, "reported"),
            (4, 400, "reported", 300, "genre"),
            (5, 400, "genre", 300, "reported"),
        ],
    ),
    "column_profile": (
        "column_name IN ('budget', 'revenue', 'genres', 'title')",
        [
            ("budget", 5, 1, 0, 3, 100.0, 400.0, None),
            ("revenue", 5, 0, 1, 4, 0.0, 500.0, None),
            ("genres", 5, 0, 0, 3, None, None, 4),
            ("title", 5, 5, 0, 0, None, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_data_folder(tmp_path_factory.mktemp("worked"), TABLES)
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(all_queries()[name], spark, data_dir)
            for name in (*WORKED_EXAMPLES, "movie_history")
        }


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_query_returns_expected_rows(results, name):
    condition, expected = WORKED_EXAMPLES[name]
    assert_rows(results[name].result().filter(condition), expected)


def test_movie_history_closes_version_on_tracked_column_change_or_delete(results):
    hours = (
        (unix_seconds(name) - FIRST_MONDAY.timestamp()) / 3600
        for name in ("valid_from", "valid_to")
    )
    versions_df = (
        results["movie_history"]
        .result()
        .select("id", "version_no", *hours, "genres", "revenue")
    )
    assert_rows(
        versions_df, [(2, 1, 1.0, 30.0, "C", None), (2, 2, 50.0, None, "C", None)]
    )
