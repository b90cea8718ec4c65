"""Round-trip tests for model serialization. The insult is synthetic test data."""

import random

import pytest

from reelwright.llm.decision_lists import Condition, DecisionList, Rule
from reelwright.llm.model_files import (
    read_classifier,
    read_decision_list,
    write_classifier,
    write_decision_list,
)
from reelwright.llm.subwords import SubwordClassifier, SubwordFeaturizer
from tests.llm.corpus import generate_text

RULES = (
    Rule(
        (
            Condition("digit_share", True, 0.1 + 0.2),
            Condition("words_per_line", False, 2.0),
        ),
        40,
        0.95,
    ),
    Rule((Condition("capital_share", True, 0.5),), 7, 1.0),
)


@pytest.mark.parametrize(
    "rules", [DecisionList(RULES), DecisionList()], ids=["two rules", "none"]
)
def test_decision_list_round_trips_and_rejects_overwrite(spark, tmp_path, rules):
    model_dir = str(tmp_path / "rules")
    write_decision_list(spark, rules, model_dir)
    with pytest.raises(Exception, match="already exists"):
        write_decision_list(spark, DecisionList(RULES[:1]), model_dir)
    assert read_decision_list(spark, model_dir) == rules


@pytest.mark.parametrize("examples", [100, 0])
def test_classifier_round_trip_preserves_scores(spark, tmp_path, examples):
    texts = [
        generate_text(random.Random(i), 20) + " blockhead" * (i % 2) for i in range(110)
    ]
    model = SubwordClassifier.fit(
        texts[:examples], [i % 2 for i in range(examples)], SubwordFeaturizer(4, 5, 18)
    )
    write_classifier(spark, model, str(tmp_path))
    assert (
        read_classifier(spark, str(tmp_path)).probabilities(texts).tolist()
        == model.probabilities(texts).tolist()
    )
