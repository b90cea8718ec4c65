"""Tests for the models using holdout sets, reference solutions and degenerate training data."""

import random
import unicodedata
from collections import Counter
from datetime import date
from math import inf

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from reelwright.models import (
    box_office,
    elasticity,
    forecast,
    ratings,
    segments,
    themes,
)
from reelwright.plans.cleaning import deduplicate_movies
from reelwright.queries.sql import load_statement
from tests.awkward import generate_edge_case_tables
from tests.support import assert_rows, make_df, items, movie, run_sql

RECENT_DATE = date(2020, 1, 1)
OUTLIER_MOVIE = movie(
    777,
    release_date=RECENT_DATE,
    genres="New",
    budget=2**62,
    popularity=inf,
    vote_average=-inf,
    runtime=None,
)


def test_revenue_model_beats_mean_baseline_without_target_leakage(sample_movies):
    movies_df = deduplicate_movies(sample_movies)
    predictions = (
        box_office.predict_revenue(movies_df).toPandas().set_index("id").sort_index()
    )
    train, test = (predictions[predictions.role == role] for role in ("train", "test"))
    model_error = np.log(test.predicted_revenue / test.revenue)
    baseline_error = np.log(train.revenue).mean() - np.log(test.revenue)
    assert np.linalg.norm(model_error) <= 0.85 * np.linalg.norm(baseline_error)

    perturbed_revenue = col("revenue") * when(
        F.year("release_date") >= 2018, 3
    ).otherwise(1)
    perturbed_predictions = (
        box_office.predict_revenue(movies_df.withColumn("revenue", perturbed_revenue))
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    assert np.allclose(
        perturbed_predictions.predicted_revenue, predictions.predicted_revenue
    )


def test_profitability_holdout_auc_beats_chance(sample_movies):
    test = (
        box_office.predict_profitability(sample_movies)
        .where("role = 'test'")
        .toPandas()
    )
    positive_scores, negative_scores = (
        test.probability[test.profitable == label].to_numpy() for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.67


def test_profitability_ignores_post_release_features(sample_movies):
    movies_df = deduplicate_movies(sample_movies)
    perturbed_columns = {
        name: col(name) * 0 for name in ("vote_count", "vote_average", "popularity")
    }
    perturbed_columns["revenue"] = col("revenue") * when(
        F.year("release_date") >= 2018, 3
    ).otherwise(1)
    original_df, perturbed_df = (
        box_office.predict_profitability(df)
        for df in (movies_df, movies_df.withColumns(perturbed_columns))
    )
    assert_rows(
        perturbed_df.select("id", "probability"),
        original_df.select("id", "probability"),
    )


@pytest.mark.parametrize(
    "history",
    [[], [movie(1)], generate_edge_case_tables(seed=4)["movie"]],
    ids=["no history", "one movie", "awkward"],
)
def test_predictions_are_in_valid_range_for_edge_cases(spark, history):
    movies_df = make_df(spark, [*history, OUTLIER_MOVIE])
    revenues = {
        row.id: row.predicted_revenue
        for row in box_office.predict_revenue(movies_df).collect()
    }
    probabilities = {
        row.id: row.probability
        for row in box_office.predict_profitability(movies_df).collect()
    }
    assert 777 in revenues and all(0 < revenue < inf for revenue in revenues.values())
    assert 777 in probabilities and all(
        0 <= probability <= 1 for probability in probabilities.values()
    )


def test_detects_rare_theme_despite_noise_and_overlapping_genre_vocabulary(spark):
    rng = random.Random(1)
    genres = ["Drama", "Comedy", "Horror", "Western"]
    rows = []
    for i in range(4000):
        words = [f"filler{rng.randrange(1800)}" for _ in range(20)]
        words += [
            f"{genres[i % 4] if rng.random() < 0.8 else rng.choice(genres)}{rng.randrange(20)}"
            for _ in range(10)
        ]
        words += [f"heist{word}" for word in rng.sample(range(20), 10 if i < 40 else 0)]
        rows.append(movie(i, genres=genres[i % 4], overview=" ".join(words)))
    heist_rows = (
        themes.assign_themes(make_df(spark, rows), themes=3).where("id < 40").collect()
    )
    assert {row.theme for row in heist_rows} == {0} and heist_rows[0].strength > 3
    assert all(word.startswith("heist") for word in heist_rows[0].keywords.split(", "))


def test_themes_cluster_by_plot_rather_than_genre(spark):
    rng = random.Random(0)
    plots = ["heist", "voyage", "revenge"]
    genres = ["Drama", "Comedy", "Horror", "Western"]
    rows = []
    for i in range(1200):
        plot, genre = plots[i % 3], genres[i % 4]
        words = ["the", *(f"{plot}{rng.randrange(20)}" for _ in range(6))]
        words += [f"{genre}{rng.randrange(30)}" for _ in range(12)]
        rows.append(
            movie(
                i,
                genres=genre,
                overview=" ".join(words),
                release_date=date(2000 + i // 600, 1, 1),
            )
        )
    assignments_df = themes.assign_themes(
        make_df(spark, [*rows, movie(-1, overview="the"), movie(-2)]), themes=3
    )

    top_pairs = Counter(
        (row.id % 3, row.theme) for row in assignments_df.where("id >= 0").collect()
    ).most_common(3)
    assert len({theme for (_, theme), _ in top_pairs}) == 3 and sum(
        count for _, count in top_pairs
    ) >= 0.95 * len(rows)
    trend = themes.theme_trend(assignments_df).collect()
    assert sum(row.movie_count for row in trend) == len(rows) + 1
    assert sum(row.year_share for row in trend) == pytest.approx(3)
    for row in trend:
        assert (row.average_rating, row.total_revenue) == (6.0, 200 * row.movie_count)
        if row.theme is not None:
            assert (
                row.genre_count == 4
                and row.top_genre_share < 0.4
                and row.keywords.startswith(tuple(plots))
            )


def test_theme_keywords_cooccur_more_often_than_chance(sample_movies):
    assignments = themes.assign_themes(sample_movies).collect()
    word_sets = [set(row.words) for row in assignments if len(row.words) < 100]
    for keywords in {row.keywords for row in assignments} - {None}:
        doc_term = np.array(
            [
                [word in word_set for word in keywords.split(", ")]
                for word_set in word_sets
            ],
            dtype=float,
        )
        assert (
            np.triu(doc_term.T @ doc_term, 1).sum()
            > 1.5 * np.triu(np.outer(doc_term.sum(0), doc_term.mean(0)), 1).sum()
        )
    repartitioned_df = themes.assign_themes(sample_movies.repartition(7))
    assert_rows(
        repartitioned_df.select("id", "theme"),
        [(row.id, row.theme) for row in assignments],
    )


def test_assigns_no_theme_without_word_cooccurrence(spark):
    rows = [
        movie(i, genres="AB"[i % 2], overview="alone" if i < 6 else "")
        for i in range(40)
    ]
    assert_rows(
        themes.assign_themes(make_df(spark, rows)).select("theme", "keywords"),
        [(None, None)] * 40,
    )


@pytest.mark.parametrize(
    "lists",
    [["A", "a, B", "B, C,", "C, A, c", "D, E", ""], ["A", "A, B", "A, C"], ["A, B"]],
)
def test_genre_effects_match_closed_form_ridge_solution(spark, lists):
    rng = random.Random(0)
    scores = [None, 0.0, 2.0, 6.5, 7.0, 65.0]
    rows = [
        movie(i, genres=rng.choice(lists), vote_average=rng.choice(scores))
        for i in range(80)
    ]
    rated_rows = [row for row in rows if row["vote_average"] and items(row["genres"])]
    genre_names = sorted(
        {genre for row in rated_rows for genre in items(row["genres"])}
    )
    design = np.array(
        [
            [1, *(name in items(row["genres"]) for name in genre_names)]
            for row in rated_rows
        ],
        dtype=float,
    )
    penalty = np.diag([0] + [1] * len(genre_names))
    baseline, *effects = np.linalg.solve(
        design.T @ design + penalty,
        design.T @ [row["vote_average"] for row in rated_rows],
    )
    expected = [
        (name, int(count), effect, baseline)
        for name, count, effect in zip(genre_names, design.sum(0)[1:], effects)
    ]
    assert_rows(ratings.genre_effects(make_df(spark, rows)), expected)


def test_genre_effects_are_exact_for_thousands_of_genres(spark):
    rng = random.Random(0)
    scores_by_genre = {f"g{i}": [rng.uniform(1, 10)] for i in range(4200)} | {
        "big": [rng.uniform(5, 9) for _ in range(16_800)]
    }
    indexed_scores = enumerate(
        (genre, score) for genre, scores in scores_by_genre.items() for score in scores
    )
    movies_df = make_df(
        spark,
        [
            movie(i, genres=genre, vote_average=score)
            for i, (genre, score) in indexed_scores
        ],
    )
    # With one genre per movie, each effect is the genre mean minus the baseline, shrunk by n / (n + 1).
    shrinkage, means = np.array(
        [
            (len(scores) / (len(scores) + 1), np.mean(scores))
            for scores in scores_by_genre.values()
        ]
    ).T
    baseline = float(shrinkage @ means / shrinkage.sum())
    effects = (shrinkage * (means - baseline)).tolist()
    assert_rows(
        ratings.genre_effects(movies_df),
        zip(
            scores_by_genre,
            map(len, scores_by_genre.values()),
            effects,
            [baseline] * 4201,
        ),
    )


def test_robust_regression_minimizes_huber_loss(spark, any_scale):
    rng = np.random.default_rng(0)
    budgets = np.exp(rng.uniform(10, 18, 200)).astype(int)
    samples_by_genre = {
        "typical": (
            budgets,
            (budgets * np.exp(rng.standard_t(2, 200).clip(-9, 9))).astype(int) + 1,
        ),
        "mistyped": (np.r_[budgets[:30], 1, 2], np.r_[budgets[:30] * 2, 10**9, 10**9]),
        "scattered": (budgets[:10], np.exp(rng.uniform(0, 40, 10)).astype(int)),
        "perfect": (budgets[:10], budgets[:10] * 3),
        "too few": (budgets[:9], budgets[:9]),
        "one budget": (np.full(20, 500), budgets[:20]),
    }
    rows = [
        (genre, int(budget), int(revenue))
        for genre, samples in samples_by_genre.items()
        for budget, revenue in zip(*samples)
    ]
    movies_df = make_df(
        spark,
        [
            movie(i, genres=genre, budget=b, revenue=r)
            for i, (genre, b, r) in enumerate(rows)
        ],
    )
    fits = elasticity.robust_budget_lines(movies_df).collect()
    movie_counts = {fit.genre: fit.movie_count for fit in fits}
    assert movie_counts == {
        "typical": 200,
        "mistyped": 32,
        "scattered": 10,
        "perfect": 10,
    }

    def huber_loss(residuals):
        return np.where(
            abs(residuals) <= 1, residuals**2 / 2, abs(residuals) - 0.5
        ).mean()

    for fit in fits:
        x, y = np.log(samples_by_genre[fit.genre])
        residuals = np.zeros_like(x)
        for _ in range(2000):
            residuals = y - np.polyval(
                np.polyfit(x, y, 1, w=np.maximum(abs(residuals), 1) ** -0.5), x
            )
        assert fit.mean_loss == pytest.approx(
            huber_loss(y - fit.intercept - fit.slope * x)
        )
        assert fit.mean_loss <= huber_loss(residuals) * 1.0001 + 1e-20


def test_segments_are_compact_and_report_distance_to_centroid(
    sample_movies, sample_dir
):
    features_sql = f"""
        SELECT id, ln(budget), ln(revenue), ln(vote_count), vote_average FROM ({load_statement("dedup_movies")})
        WHERE budget > 0 AND revenue > 0 AND vote_count > 0 AND vote_average > 0 AND vote_average <= 10 ORDER BY id
    """
    features = run_sql(features_sql, sample_dir).to_pandas().set_index("id")
    standardized = (features - features.mean()) / features.std()
    assignments = (
        segments.market_segments(sample_movies).toPandas().set_index("id").sort_index()
    )
    assert list(assignments.index) == list(standardized.index) and set(
        assignments.segment
    ) == set(range(8))
    distances = np.linalg.norm(
        standardized.to_numpy()[:, None]
        - standardized.groupby(assignments.segment).mean().to_numpy(),
        axis=2,
    )
    assert np.allclose(
        assignments.distance,
        distances[np.arange(len(assignments)), assignments.segment],
    )
    assert (distances.argmin(1) == assignments.segment).mean() >= 0.95
    assert (assignments.distance**2).sum() <= 0.45 * (standardized**2).to_numpy().sum()


@pytest.mark.parametrize("count", [1, 5])
def test_identical_movies_share_a_segment(spark, count):
    movies_df = make_df(
        spark,
        [movie(i) for i in range(count)]
        + [movie(9, budget=None), movie(10, vote_average=11.0)],
    )
    assert_rows(
        segments.market_segments(movies_df), [(i, 0, 0.0) for i in range(count)]
    )


def test_forecasts_beat_historical_mean_baseline(sample_movies, sample_dir):
    trend = run_sql(load_statement("time_trend_analysis"), sample_dir).to_pandas()
    counts = trend.set_index(["genre", "year"]).movie_count.to_dict()
    means = trend[trend.year <= 2020].groupby("genre").movie_count.sum() / 21
    forecasts = forecast.forecast_counts(sample_movies).collect()
    assert_rows(
        [row[:3] for row in forecasts],
        [
            (genre, year, counts.get((genre, year), 0) if year <= 2023 else None)
            for genre in means.index
            for year in range(2021, 2027)
        ],
    )
    assert all(0 <= row.forecast_count < inf for row in forecasts)
    holdout_rows = [row for row in forecasts if row.year <= 2023]
    model_error = sum(
        abs(row.forecast_count - row.actual_count) for row in holdout_rows
    )
    assert model_error <= 0.85 * sum(
        abs(means[row.genre] - row.actual_count) for row in holdout_rows
    )


def test_forecasts_exclude_holdout_years_from_training(spark):
    train_rows = [
        movie(year, release_date=date(year, 1, 1)) for year in range(2000, 2021)
    ]
    holdout_rows = [
        movie(i, release_date=date(2022, 1, 1), genres="Drama, Newcomer")
        for i in range(50)
    ]
    forecasts_df = forecast.forecast_counts(make_df(spark, train_rows + holdout_rows))
    assert_rows(
        forecasts_df,
        [
            ("drama", year, {2021: 0, 2022: 50, 2023: 0}.get(year), 1.0)
            for year in range(2021, 2027)
        ],
    )
