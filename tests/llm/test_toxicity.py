"""Tests for the subword classifier on held-out documents and misspellings. The toxic examples are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, crc32, when

from reelwright.llm import queries
from reelwright.llm.examples import SampleLimits, sample_labelled_texts
from reelwright.llm.subwords import SubwordClassifier, SubwordFeaturizer
from reelwright.llm.toxicity import score_toxicity, train_toxicity_model
from reelwright.sources.tables import read_table, table_path
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support import assert_rows, make_df


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    texts = [
        f"{generate_text(rng, 30)} {rng.choice(['blockhead', 'nincompoop']) if i % 5 == 0 else ''}"
        for i in range(500)
    ]
    labels_df = make_labels_df(spark, [(i, int(i % 5 == 0)) for i in range(500)])
    return train_toxicity_model(documents(spark, enumerate(texts)), labels_df)


def test_featurizer_emits_words_and_ngrams_regardless_of_context():
    ((_, text_indices, buckets),) = SubwordFeaturizer(3, 4).bags(
        ["Été", "", "a, ÉTÉ!", "a"]
    )
    bags = [sorted(buckets[text_indices == i]) for i in range(4)]
    assert list(map(len, bags)) == [1 + 3 + 2, 0, 8, 1 + 1] and bags[2] == sorted(
        bags[0] + bags[3]
    )


def test_classifier_generalizes_to_unseen_misspellings(model):
    context = generate_text(random.Random(11), 12)
    scores = model.probabilities(
        [
            f"{context} {word}"
            for word in ("BLOCKHEADS", "blokhead", "nincompo0p", "sunshine", "")
        ]
    )
    assert (scores >= 0.5).tolist() == [True, True, True, False, False]


def test_score_toxicity_uses_full_text_of_each_row(spark, model):
    rng = random.Random(12)
    rows = with_edge_case_rows(
        [
            *(generate_text(rng, 40) for _ in range(5)),
            generate_text(rng, 200_000) + " blockhead" * 8000,
        ]
    )
    expected = [
        (*row, float(model.probabilities([row[1] or ""])[0]), int(row[0] == 5))
        for row in rows
    ]
    assert_rows(score_toxicity(documents(spark, rows), model), expected)
    assert all(0 <= score <= 1 for *_, score, _ in expected)


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1 / 3), ([0, 0], 1 / 7), ([1, 1], 5 / 7), ([0, 1], 3 / 7)],
)
def test_degenerate_training_data_yields_constant_score(labels, score):
    model = SubwordClassifier.fit(["", "some text"][: len(labels)], labels)
    assert model.probabilities(["", "some text"]) == pytest.approx(score)


def test_sampling_deduplicates_texts_and_drops_ambiguous_labels(spark):
    docs_df = documents(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, "a"),
            (3, "b"),
            (4, "b"),
            (5, None),
            (6, "c"),
            (None, "d"),
            (7, "e"),
        ],
    )
    labels_df = make_labels_df(
        spark,
        [
            (1, 1),
            (2, 1),
            (3, 0),
            (4, 1),
            (5, 0),
            (5, 0),
            (5, 1),
            (6, None),
            (None, 1),
            (7, 2),
            (8, 1),
        ],
    )
    assert_rows(
        sample_labelled_texts(docs_df, labels_df, "toxic", SampleLimits(99, 999)).drop(
            "text_key"
        ),
        [("a", 1), ("", 0)],
    )


@pytest.mark.parametrize("size", [SampleLimits(60, 10**6), SampleLimits(10**6, 600)])
def test_sampling_respects_limits_and_keeps_minority_class(spark, size):
    docs_df = documents(spark, [(i, f"text {i:05}") for i in range(1000)])
    labels_df = make_labels_df(spark, [(i, int(i < 10)) for i in range(1000)])
    sample_df = sample_labelled_texts(docs_df, labels_df, "toxic", size)
    counts = dict(sample_df.groupBy("label").count().collect())
    assert counts[1] == 10 and 15 <= counts[0] <= 30
    assert_rows(
        sample_labelled_texts(docs_df.repartition(7), labels_df, "toxic", size),
        sample_df,
    )


def test_classifier_meets_quality_thresholds_on_held_out_documents(spark, sample_dir):
    larger_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    scored_df = (
        queries.toxicity_scores(spark, larger_sample_dir)
        .where("held_out")
        .join(read_table(spark, larger_sample_dir, "labels"), "doc_id")
    )
    scored_pdf = scored_df.toPandas()
    toxic, clean = (
        scored_pdf.score[scored_pdf.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (
        (toxic >= 0.5).mean() >= 0.9
        and (clean >= 0.5).mean() <= 0.01
        and (toxic[:, None] > clean).mean() >= 0.95
    )


def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, sample_dir, tmp_path
):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped = when(
        crc32(col("doc_id").cast("string")) % 5 == 0, 1 - col("toxic")
    ).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped).write.parquet(table_path(tmp_path, "labels"))
    docs_df.select("doc_id", "text").write.parquet(table_path(tmp_path, "documents"))
    assert_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, sample_dir),
    )
