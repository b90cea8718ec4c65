"""Tests that compare sketch-based and sample-based estimates with exact results."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import desc

from reelwright.plans import cleaning, estimates
from reelwright.queries.sql import load_statement
from reelwright.rules import DEFAULT_RULES
from tests.support import assert_rows, make_df, items, movie, run_sql


def test_approx_median_imputes_observed_value_near_exact_median(
    sample_movies, sample_dir
):
    source_by_id = {
        row["id"]: row
        for row in run_sql(load_statement("zero_to_null"), sample_dir).to_pylist()
    }
    imputed = cleaning.impute_measures(sample_movies, "approx_median").collect()
    assert sorted(row.id for row in imputed) == sorted(source_by_id)
    assert all(
        row.filled_count == list(source_by_id[row.id].values()).count(None)
        for row in imputed
    )
    for name in DEFAULT_RULES.filled:
        assert all(source_by_id[row.id][name] in (None, row[name]) for row in imputed)
        (fill_value,) = {
            row[name] for row in imputed if source_by_id[row.id][name] is None
        }
        values = np.array(
            [row[name] for row in source_by_id.values() if row[name] is not None]
        )
        assert (
            fill_value in values
            and max((values < fill_value).mean(), (values > fill_value).mean()) <= 0.501
        )


def test_genre_quantiles_are_within_half_a_percent_by_rank(spark):
    rng = random.Random(0)
    genre_lists = ["A", "a, B", "C", ""]
    weights = [900, 90, 1, 9]
    rows = [
        movie(
            i,
            genres=rng.choices(genre_lists, weights)[0],
            budget=int(rng.paretovariate(0.5)) - 2,
        )
        for i in range(20_000)
    ]
    budgets_by_genre = defaultdict(list)
    for row in rows:
        for genre in items(row["genres"]) if row["budget"] else []:
            budgets_by_genre[genre].append(row["budget"])
    actual = estimates.genre_quantiles(
        make_df(spark, rows), measures=["budget"]
    ).collect()
    assert Counter(row.genre for row in actual) == dict.fromkeys("abc", 6)
    for row in actual:
        values = np.array(budgets_by_genre[row.genre])
        assert row.value_count == len(values) and row.estimate in values
        assert 100 * (values < row.estimate).mean() <= row.percent_point + 0.5
        assert 100 * (values <= row.estimate).mean() >= row.percent_point - 0.5


def test_approx_distinct_movie_counts_are_within_five_percent(spark, sample_movies):
    synthetic_df = make_df(spark, [movie(i % 30_000) for i in range(40_000)])
    movies_df = sample_movies.union(synthetic_df)
    ids_by_group = defaultdict(list)
    for row in movies_df.select("id", "genres", "release_date").dropna().collect():
        for genre in items(row.genres):
            ids_by_group[genre, row.release_date.year].append(row.id)
            ids_by_group[genre, None].append(row.id)
    actual = estimates.distinct_movies(movies_df).collect()
    assert_rows(
        [row[:3] for row in actual],
        [(*group, len(ids)) for group, ids in ids_by_group.items()],
    )
    assert all(
        row.approx_movies
        == pytest.approx(len(set(ids_by_group[row[:2]])), rel=0.05, abs=2)
        for row in actual
    )


def test_frequent_companies_finds_heavy_hitters_in_long_tailed_data(spark):
    rng = random.Random(0)
    rows = [
        movie(
            i, production_companies=f"Big {int(rng.paretovariate(0.7))}, One-off {i},"
        )
        for i in range(40_000)
    ]
    exact_counts = Counter(
        company for row in rows for company in items(row["production_companies"])
    )
    actual = estimates.frequent_companies(make_df(spark, rows)).collect()
    tolerance = exact_counts.total() / 1000
    assert [
        row.place
        for row in sorted(actual, key=lambda row: (-row.approx_movies, row.company))
    ] == list(range(1, 21))
    assert all(row.total_credits == exact_counts.total() for row in actual)
    assert all(
        abs(row.approx_movies - exact_counts[row.company]) <= tolerance
        for row in actual
    )
    min_top_k_count = min(exact_counts.pop(row.company) for row in actual)
    assert max(exact_counts.values()) <= min_top_k_count + 2 * tolerance


def test_frequent_companies_breaks_ties_by_name(spark):
    movies_df = make_df(
        spark,
        [
            movie(1, production_companies="z, é, b"),
            movie(2, production_companies="Z"),
            movie(3),
        ],
    )
    assert_rows(
        estimates.frequent_companies(movies_df, count=2),
        [(1, "z", 2, 4), (2, "b", 1, 4)],
    )


def test_frequent_companies_returns_full_top_k_without_heavy_hitters(spark):
    movies_df = make_df(
        spark, [movie(i, production_companies=f"One-off {i:05}") for i in range(30_000)]
    )
    expected = [(i + 1, f"one-off {i:05}", 1, 30_000) for i in range(20)]
    assert_rows(estimates.frequent_companies(movies_df), expected)


def test_roi_confidence_intervals_match_row_level_bootstrap(spark):
    rng = np.random.default_rng(0)
    budgets = rng.integers(1_000, 100_000, 5_000)
    revenues = (budgets * rng.lognormal(0, 1, len(budgets))).astype(int) + 1
    rows = [
        movie(i, budget=int(budgets[i]), revenue=int(revenues[i]))
        for i in range(len(budgets))
    ]
    edge_cases = [
        movie(-1, genres="Lone, lone ", revenue=-50),
        movie(-2, budget=0),
        movie(-3, revenue=None),
        *rows[:9],
    ]
    movies_df = make_df(spark, rows + edge_cases)
    drama_row, lone_row = actual = sorted(
        estimates.return_confidence(movies_df).collect()
    )

    resamples = rng.integers(len(budgets), size=(1_000, len(budgets)))
    low, high = np.quantile(
        revenues[resamples].sum(1) / budgets[resamples].sum(1) - 1, [0.05, 0.95]
    )
    assert drama_row[:3] == (
        "drama",
        5_000,
        pytest.approx(revenues.sum() / budgets.sum() - 1),
    )
    assert (drama_row.roi_low, drama_row.roi_high) == pytest.approx(
        (low, high), abs=0.15 * (high - low)
    )
    assert_rows([lone_row], [("lone", 1, -1.5, -1.5, -1.5)])
    assert_rows(estimates.return_confidence(movies_df.repartition(7)), actual)


def test_scatter_sample_is_stratified_deterministic_and_representative(
    sample_movies, sample_dir
):
    eligible_sql = load_statement("eligible_by_genre")
    population_sql = f"SELECT genre, id, budget, revenue FROM ({eligible_sql}) WHERE budget > 0 AND revenue <> 0"
    population_pdf = run_sql(population_sql, sample_dir).to_pandas()
    sample_df = estimates.scatter_sample(sample_movies)
    assert_rows(
        estimates.scatter_sample(
            sample_movies.repartition(7).sortWithinPartitions(desc("title"))
        ),
        sample_df,
    )

    samples_by_genre = dict(list(sample_df.toPandas().groupby("genre")))
    assert set(samples_by_genre) == set(population_pdf.genre)
    for genre, stratum in population_pdf.groupby("genre"):
        sample = samples_by_genre[genre]
        assert sorted(sample.draw_no) == list(range(1, min(200, len(stratum)) + 1))
        assert sample.id.is_unique and len(sample.merge(stratum)) == len(sample)
        assert sample.weight.sum() == pytest.approx(len(stratum))
        for name in ("id", "budget", "revenue"):
            assert (
                max(
                    abs((sample[name] <= x).mean() - (stratum[name] <= x).mean())
                    for x in stratum[name]
                )
                <= 0.2
            )
