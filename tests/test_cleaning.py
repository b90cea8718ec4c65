"""Tests for cleaning and the published summaries, using cases small enough to verify by hand."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from reelwright.functions.lists import split_tags, tidy_items
from reelwright.operators.imputation import impute, zero_to_null
from reelwright.operators.outliers import drop_outliers
from reelwright.plans import cleaning, quality, summaries
from reelwright.rules import DEFAULT_RULES, Rules
from reelwright.schema import MOVIE_COLUMNS, DEDUP_ORDER
from tests.awkward import generate_edge_case_tables
from tests.support import assert_rows, make_df, movie

WORKED_COLUMNS = (
    "id",
    "release_date",
    "genres",
    "runtime",
    "budget",
    "revenue",
    "vote_count",
    "vote_average",
)
WORKED_EXAMPLE = [
    (1, date(2000, 1, 1), "Action, Drama", 100, 100, 300, 10, 8.0),
    (1, date(2000, 1, 1), "Action, Drama", 100, 100, 300, 10, 8.0),
    (2, date(1999, 12, 31), "Drama", 90, 100, 50, 20, 6.0),
    (3, date(2023, 12, 31), " COMEDY,drama ", 0, 0, 200, 30, 0.0),
    (4, date(2024, 1, 1), "Action", 100, 9000, 9000, 10, 9.0),
    (5, None, "Action", 100, 9000, 9000, 10, 9.0),
    (6, date(2010, 6, 1), None, 100, 9000, 9000, 10, 9.0),
    (7, date(2010, 6, 1), "Action", 110, 10, 210, 10, 7.0),
    (8, date(2010, 6, 1), "Action", 120, 10, 211, 10, 5.0),
    (9, date(2010, 6, 1), "Comedy", 95, 100, 0, 0, 6.5),
    (10, date(2010, 6, 1), "Horror", 80, 100, -100, 10, 4.0),
    (11, date(2010, 6, 1), "Horror", 80, 100, -101, 10, 3.0),
    (12, date(2015, 3, 1), "Drama, Drama", 100, 200, 400, 10, 9.0),
    (13, date(2015, 3, 1), "Action ,Comedy,", 100, None, 100, 10, 7.0),
    (14, date(2015, 3, 1), "Western", 100, 105, 100, 100000, 7.5),
    (15, date(2020, 2, 29), "Music", 100, 1, 100, 10, 5.5),
]
MEAN_RATING = 68.5 / 11


@pytest.fixture
def worked(spark):
    return make_df(spark, [dict(zip(WORKED_COLUMNS, row)) for row in WORKED_EXAMPLE])


def test_summaries_match_worked_example(worked):
    tables = summaries.summarize(worked)
    assert_rows(
        tables["genre_distribution"],
        [
            ("", 1, 7.0, 100),
            ("action", 3, 20 / 3, 721),
            ("action ", 1, 7.0, 100),
            ("comedy", 3, (13.5 + MEAN_RATING) / 3, 433),
            ("drama", 5, (32 + MEAN_RATING) / 5, 1350),
            ("horror", 2, 3.5, -201),
            ("music", 1, 5.5, 100),
        ],
    )
    assert_rows(
        tables["average_roi_by_genre"].select("genre", F.round("average_ROI", 6)),
        [
            ("", 0.219512),
            ("action", 11.0),
            ("action ", 0.219512),
            ("comedy", 0.662846),
            ("drama", 0.987805),
            ("horror", -2.0),
        ],
    )
    assert_rows(
        tables["time_trend_analysis"],
        [
            (2000, "action", 1, 8.0, 300),
            (2000, "drama", 1, 8.0, 300),
            (2010, "action", 2, 6.0, 421),
            (2010, "comedy", 1, 6.5, 133),
            (2010, "horror", 2, 3.5, -201),
            (2015, "", 1, 7.0, 100),
            (2015, "action ", 1, 7.0, 100),
            (2015, "comedy", 1, 7.0, 100),
            (2015, "drama", 2, 9.0, 800),
            (2020, "music", 1, 5.5, 100),
            (2023, "comedy", 1, MEAN_RATING, 200),
            (2023, "drama", 1, MEAN_RATING, 200),
        ],
    )


def test_cleaning_funnel_matches_worked_example(worked):
    counts_df = quality.cleaning_funnel(worked).select("stage_no", "row_count")
    assert_rows(counts_df, enumerate([16, 15, 13, 12, 11, 16, 15, 13], start=1))


def test_summarize_applies_custom_rules(worked):
    rules = Rules(latest_year=2010, first_trend_year=1999, sigmas=100, roi_range=(0, 2))
    tables = summaries.summarize(worked, rules)
    assert {row.year for row in tables["time_trend_analysis"].collect()} == {
        1999,
        2000,
        2010,
    }
    # The comedy's revenue is now imputed as 95, which puts its ROI just below roi_range.
    assert_rows(tables["average_roi_by_genre"], [("action", 2.0), ("drama", 2.0)])


def test_inconsistent_rules_are_rejected():
    with pytest.raises(ValueError, match="popularity"):
        Rules(screened=("popularity",))
    with pytest.raises(ValueError, match="first_trend_year"):
        Rules(latest_year=1990)


def test_deduplication_keeps_same_row_regardless_of_input_order_and_projection(spark):
    rows = [
        dict.fromkeys(MOVIE_COLUMNS) | row
        for row in generate_edge_case_tables(seed=2)["movie"]
    ]
    ranked = sorted(
        rows,
        key=lambda row: [(row[name] is not None, row[name]) for name in DEDUP_ORDER],
    )
    deduplicated = {row["id"]: row for row in ranked}.values()
    random.Random(0).shuffle(rows)
    movies_df = make_df(spark, rows).repartition(5)
    for columns in (DEDUP_ORDER, ["budget"], ["title", "genres"]):
        expected = [[row[name] for name in ("id", *columns)] for row in deduplicated]
        assert_rows(cleaning.deduplicate_movies(movies_df, columns), expected)
        assert_rows(
            cleaning.deduplicate_movies(
                cleaning.deduplicate_movies(movies_df), columns
            ),
            expected,
        )


def test_cleaning_deduplicates_before_dropping_incomplete_rows(spark):
    movies_df = make_df(
        spark, [movie(1), movie(1, vote_count=11, genres=None), movie(2, genres="")]
    )
    assert_rows(cleaning.clean_movies(movies_df).select("id"), [(2,)])


@pytest.mark.parametrize("strategy", ["mean", "median"])
def test_cleaning_matches_imputation_then_outlier_removal(spark, strategy):
    movies_df = make_df(spark, generate_edge_case_tables(seed=3)["movie"])
    rules = DEFAULT_RULES
    eligible_df = zero_to_null(
        cleaning.get_eligible_movies(movies_df, rules.filled), rules.filled
    )
    expected = drop_outliers(
        impute(eligible_df, rules.filled, strategy), rules.screened, rules.sigmas
    ).collect()
    strategy_rules = Rules(fill_strategy=strategy)
    assert_rows(cleaning.clean_movies(movies_df, rules=strategy_rules), expected)
    rejected_ids = {
        row.id for row in quality.rejected_movies(movies_df, strategy_rules).collect()
    }
    assert rejected_ids == {row.id for row in movies_df.collect()} - {
        row.id for row in expected
    }


@pytest.mark.parametrize("strategy", ["mean", "median"])
def test_integer_imputation_truncates_toward_zero_without_precision_loss(
    spark, strategy
):
    max_long = 2**63 - 1
    rows = [(2, -2, max_long, 2.0, None), (3, -3, max_long - 2, 3.0, None), (None,) * 5]
    df = make_df(spark, rows, "a long, b int, c long, d double, e long")
    imputed_df = impute(df, df.columns, strategy)
    assert imputed_df.dtypes == df.dtypes
    assert_rows(
        imputed_df, [*df.dropna(how="all").collect(), (2, -2, max_long - 1, 2.5, None)]
    )


def test_impute_rejects_unknown_strategy(worked):
    with pytest.raises(ValueError, match="mode"):
        impute(worked, ["budget"], "mode")


def test_constant_column_has_no_outliers_even_beyond_double_precision(spark):
    movies_df = make_df(
        spark, [movie(i, budget=2**62 + 1 if i % 3 else 0) for i in range(50)]
    ).repartition(7)
    assert_rows(
        cleaning.clean_movies(movies_df).groupBy("budget").count(), [(2**62 + 1, 50)]
    )


def test_outlier_bounds_are_inclusive(spark):
    df = make_df(spark, [(-5,), (0,), (5,)], "x long")
    assert drop_outliers(df, ["x"], sigmas=1).count() == 3
    assert drop_outliers(df, ["x"], sigmas=0.999).count() == 1


def test_missing_budgets_yield_no_roi_but_keep_genre_distribution(spark):
    tables = summaries.summarize(
        make_df(spark, [movie(1, budget=0), movie(2, budget=None, vote_average=0.0)])
    )
    assert_rows(tables["average_roi_by_genre"], [])
    assert_rows(tables["genre_distribution"], [("drama", 2, 6.0, 400)])


def test_roi_is_null_when_imputed_budget_is_zero(spark):
    movies_df = make_df(
        spark,
        [movie(1, budget=100), movie(2, budget=-100, revenue=-50), movie(3, budget=0)],
    )
    assert_rows(
        summaries.tagged_returns(movies_df).select("id", "ROI"),
        [(1, 1.0), (2, -0.5), (3, None)],
    )


def test_split_tags_and_tidy_items_parse_comma_separated_lists(spark):
    cases = [
        ("A ,B,", ["a ", "b", ""], ["a", "b"]),
        ("", [""], []),
        (None, None, []),
        ("\tDrama,\n DRAMA ", ["\tdrama", "drama"], ["drama"]),
        (
            "Science  Fiction,\xa0ÉPOPÉE",
            ["science  fiction", "\xa0épopée"],
            ["science  fiction", "\xa0épopée"],
        ),
    ]
    df = make_df(spark, [case[:1] for case in cases], "text string")
    assert_rows(df.select("text", split_tags("text"), tidy_items("text")), cases)
