"""Train a classifier without ground truth, from the votes of labelers of unknown reliability (Ratner et al., 2016).

Each row has an array of ``votes``, each a ``labeler`` and its ``verdict`` (1 positive, -1 negative), and an array of
categorical ``features``. Spark counts the rows for each distinct combination of the two. The label model and the
classifier need only those counts, whose number is bounded by the labelers and categories rather than the data size.
The classifier is evaluated as a Spark expression.
"""

from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    create_map,
    exp,
    lit,
    transform,
    try_element_at,
)

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of rows.
_PRIOR_RELIABILITY, _PRIOR_ROWS = 0.8, 10
_MAX_ITERATIONS = 500
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class WeakSupervisionModel:
    """Estimated labeler accuracies and the logistic regression weights trained on the resulting soft labels."""

    reliabilities: dict[str, float]
    weights: dict[str, float]

    def probability(self, votes: Column, features: Column) -> Column:
        """Return the probability that a row is positive."""
        weights = create_map(*map(lit, chain(("", 0.0), *self.weights.items())))

        def get_weight(name: Column) -> Column:
            return coalesce(try_element_at(weights, name), lit(0.0))

        vote_terms = transform(
            votes, lambda vote: vote["verdict"] * get_weight(vote["labeler"])
        )
        terms = concat(vote_terms, transform(features, get_weight))
        return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


def fit_weak_model(df: DataFrame) -> WeakSupervisionModel:
    """Estimate reliabilities by expectation-maximisation, and train the classifier on the resulting soft labels."""
    patterns = sorted(df.groupBy("votes", "features").count().collect())
    if not patterns:
        return WeakSupervisionModel({}, {})
    labelers = sorted({vote.labeler for pattern in patterns for vote in pattern.votes})
    input_names = [
        *labelers,
        *sorted({name for pattern in patterns for name in pattern.features}),
    ]
    pattern_values = [
        dict(pattern.votes) | dict.fromkeys(pattern.features, 1) for pattern in patterns
    ]
    inputs = np.array(
        [[values.get(name, 0) for name in input_names] for values in pattern_values],
        float,
    )
    counts = np.array([pattern["count"] for pattern in patterns], float)

    reliabilities, soft_labels = estimate_reliabilities(
        inputs[:, : len(labelers)], counts
    )
    # Log-scale the counts so that a very frequent pattern does not dominate the fit.
    weights = _fit_logistic(inputs, soft_labels, np.log1p(counts))
    return WeakSupervisionModel(
        dict(zip(labelers, reliabilities.tolist())), dict(zip(input_names, weights))
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it votes, and each vote pattern's probability of being positive.

    Assumes that labelers make independent errors and are no worse than random.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        soft_labels = _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        expected_correct = (counts * soft_labels) @ (votes > 0) + (
            counts * (1 - soft_labels)
        ) @ (votes < 0)
        estimate = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_ROWS) / (
            counts @ (votes != 0) + _PRIOR_ROWS
        )
        previous = reliabilities
        reliabilities = np.clip(estimate, 0.51, 0.995)
        if np.abs(reliabilities - previous).max() < 1e-7:
            break
    return reliabilities, soft_labels


def _fit_logistic(
    inputs: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> list[float]:
    weights = np.zeros(inputs.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(inputs @ weights)
        gradient = (
            inputs.T @ (sample_weights * (predicted - targets)) + _L2_PENALTY * weights
        )
        hessian = (
            inputs.T * sample_weights * predicted * (1 - predicted)
        ) @ inputs + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights.tolist()


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
