"""Test quality metrics against a naive reference, and learned rules against known rules and held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from reelwright.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from reelwright.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from reelwright.sources.tables import read_table
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.llm.plain import naive_quality_metrics
from tests.support import assert_rows, make_df

REPORT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_quality_metrics_match_reference(spark):
    rng = random.Random(9)
    texts = [
        "".join(
            rng.choices(
                ["a ", "é ", "#\n", "<🎬> ", " \n", "A\r\n"], k=rng.randrange(90)
            )
        )
        for _ in range(80)
    ]
    boundary_text = "1 2 3 4 5 1 2 3 4 5 " + " ".join(f"w{i}" for i in range(40))
    texts += [
        boundary_text,
        boundary_text.removesuffix(" w39"),
        "a " * 5,
        "a " * 6,
        generate_text(rng, 150_000) + " x" * 9,
    ]
    rows = with_edge_case_rows(texts)
    assert_rows(
        evaluate_quality(documents(spark, rows), DecisionList()).select(
            *REPORT_COLUMNS
        ),
        [naive_quality_metrics(*row) for row in rows],
    )


def test_reports_first_matching_rule_and_uses_strict_thresholds(spark):
    uppercase_rule = Rule(
        (Condition("capital_share", True, 0.5), Condition("chars_per_word", False, 3.0))
    )
    rules = DecisionList(
        (Rule((Condition("symbols_per_word", True, 0.1),)), uppercase_rule)
    )
    base_text = "a b c d e f g h i j"
    rows = list(
        enumerate(
            [
                base_text,
                base_text + "#",
                base_text.upper() + "##",
                base_text.upper(),
                "too short",
            ]
        )
    )
    assert_rows(
        evaluate_quality(documents(spark, rows), rules).select(
            "doc_id", "rejected_by", "kept"
        ),
        [
            (0, None, True),
            (1, None, True),
            (2, "symbols_per_word > 0.1", False),
            (3, "capital_share > 0.5 AND chars_per_word < 3.0", False),
            (4, None, False),
        ],
    )
    assert_rows(drop_low_quality(documents(spark, rows), rules), rows[:2])


def test_recovers_known_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    examples = np.rec.fromarrays(rng.random((4, 9000)), names=["a", "b", "c", "noise"])
    true_labels = (examples.a > 0.85) | ((examples.b < 0.3) & (examples.c > 0.6))
    rules = learn_decision_list(
        examples[:6000], (true_labels ^ (rng.random(9000) < 0.02))[:6000]
    ).rules
    rule_features = [
        sorted({condition.statistic for condition in rule.conditions}) for rule in rules
    ]
    assert sorted(rule_features) == [["a"], ["b", "c"]]
    matches = [
        np.all([condition.holds(examples) for condition in rule.conditions], axis=0)
        for rule in rules
    ]
    assert (np.any(matches, axis=0) == true_labels)[6000:].mean() > 0.99


def test_high_recall_feature_does_not_mask_high_precision_features():
    rng = np.random.default_rng(1)
    category = rng.choice(5, 5000, p=[0.88, 0.03, 0.03, 0.03, 0.03])
    high_recall_feature = (category > 0) | (rng.random(5000) < 0.03)
    examples = np.rec.fromarrays(
        np.array([high_recall_feature, category == 1, category == 2], float),
        names=["broad", "a", "b"],
    )
    rules = learn_decision_list(examples, category > 0).rules
    assert sorted(map(str, rules)) == ["a > 0.5", "b > 0.5"]


def test_constant_feature_yields_no_rules():
    assert not learn_decision_list(
        np.rec.fromarrays([np.ones(30)], names=["a"]), np.arange(30) % 2 == 0
    ).rules


def test_single_class_labels_yield_no_rules(spark):
    docs = documents(
        spark,
        [(doc_id, generate_text(random.Random(doc_id), 30)) for doc_id in range(9)],
    )
    labels_df = make_df(
        spark,
        [*((doc_id, 0) for doc_id in range(8)), (8, None), (None, 1)],
        "doc_id long, quality int",
    )
    assert learn_quality_rules(docs, labels_df) == DecisionList()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_learned_rules_generalize_to_held_out_labels(spark, sample_dir, size):
    docs, labels_df = (
        read_table(spark, sample_dir.replace("sf0.01", size), name)
        for name in ("documents", "labels")
    )
    is_train = col("doc_id") % 2 == 0
    evaluated_df = evaluate_quality(
        docs, learn_quality_rules(docs, labels_df.filter(is_train))
    )
    held_out_df = evaluated_df.filter("n_words >= 10").join(
        labels_df.filter(~is_train), "doc_id"
    )
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.1
