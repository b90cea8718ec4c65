"""Hashed subword features and a text classifier over their averaged embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016), with the character n-grams
of Bojanowski et al. (2017). A misspelt word shares most n-grams with the correct spelling, so their vectors are similar.
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

from reelwright.llm.batches import HASH_MULTIPLIER, owners, slice_by_size, run_bounds

_CHARS_PER_CHUNK = 1 << 16
_CHUNK_PATTERN = re.compile(rf"(?s).{{1,{_CHARS_PER_CHUNK}}}\S*")
_UNICODE_PLANE_SIZE = 1 << 16
# Letters, marks and numbers are word characters. The last entry covers all supplementary planes (e.g. emoji).
_IS_WORD_CHAR = np.array(
    [
        *(
            unicodedata.category(chr(code_point))[0] in "LMN"
            for code_point in range(_UNICODE_PLANE_SIZE)
        ),
        True,
    ]
)


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Hashes each lowercased word and its character n-grams, with a boundary marker at both ends of the word."""

    shortest: int = 3
    longest: int = 6
    hash_bits: int = 22

    def bags(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield consecutive slices of ``texts`` with each subword's text index (within the slice) and hash bucket."""
        for rows in slice_by_size([len(text) + 1 for text in texts], _CHARS_PER_CHUNK):
            lowercased = [text.lower() for text in texts[rows]]
            code_points = np.frombuffer(
                f" {' '.join(lowercased)} ".encode("utf-32-le", "replace"), "<u4"
            )
            is_word_char = _IS_WORD_CHAR.take(code_points, mode="clip")
            symbols = (code_points * is_word_char).astype(np.uint64) + np.uint64(1)
            char_to_text = owners([len(text) + 1 for text in lowercased]).astype(
                np.int32
            )
            text_idx, buckets = zip(
                *(
                    (char_to_text[starts], self._buckets(hashes))
                    for starts, hashes in self._hashes(symbols, is_word_char)
                )
            )
            yield rows, np.concatenate(text_idx), np.concatenate(buckets)

    def _hashes(
        self, symbols: np.ndarray, is_word_char: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        hashes = symbols[:-1] * HASH_MULTIPLIER + symbols[1:]
        within_word = np.ones(len(hashes), bool)
        for length in range(3, self.longest + 1):
            hashes = hashes[:-1] * HASH_MULTIPLIER + symbols[length - 1 :]
            within_word = within_word[:-1] & is_word_char[length - 2 : -1]
            starts = np.flatnonzero(within_word)
            if length >= self.shortest:
                yield starts, hashes[starts]
            if length == 3:
                # A whole word's hash is the sum of its mixed trigram hashes.
                first_trigrams = np.flatnonzero(~is_word_char[starts])
                yield starts[first_trigrams], np.add.reduceat(
                    _mix_hashes(hashes[starts]), first_trigrams
                )

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (_mix_hashes(hashes) >> np.uint64(64 - self.hash_bits)).astype(np.int32)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. A subword needs a class skew of ``min_evidence`` standard errors to be embedded."""

    dimensions: int = 16
    steps: int = 300
    learning_rate: float = 0.03
    weight_decay: float = 1e-4
    min_evidence: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """Binary softmax classifier over a text's mean subword embedding. Buckets not in ``buckets`` embed as zero."""

    subwords: SubwordFeaturizer
    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability of class 1 for each text. Texts without words are scored from the bias alone."""
        # Both layers are linear, so the output layer can be applied to the embeddings before they are averaged.
        bucket_margins = np.zeros(1 << self.subwords.hash_bits, np.float32)
        bucket_margins[self.buckets] = self.embeddings @ (
            self.output[:, 1] - self.output[:, 0]
        )
        # Split long texts at word boundaries, which leaves their subwords unchanged.
        chunks_by_text = list(map(_CHUNK_PATTERN.findall, texts))
        chunk_to_text = owners(np.array(list(map(len, chunks_by_text)), int))
        sums, counts = np.zeros((2, len(texts)))
        for rows, chunk_idx, bucket_idx in self.subwords.bags(
            list(chain.from_iterable(chunks_by_text))
        ):
            np.add.at(
                sums,
                chunk_to_text[rows],
                np.bincount(
                    chunk_idx, bucket_margins[bucket_idx], len(chunk_to_text[rows])
                ),
            )
            np.add.at(
                counts,
                chunk_to_text[rows],
                np.bincount(chunk_idx, minlength=len(chunk_to_text[rows])),
            )
        return _positive_class_probability(
            sums / np.maximum(counts, 1) + self.bias[1] - self.bias[0]
        )

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        labels: Sequence[int],
        featurizer: SubwordFeaturizer = SubwordFeaturizer(),
        config: TrainingConfig = TrainingConfig(),
    ) -> "SubwordClassifier":
        """Jointly train the embeddings and output layer with Adam on class-balanced cross-entropy."""
        labels = np.array(labels, np.int64)
        bucket_scores = _score_buckets(texts, labels, featurizer, config.min_evidence)
        buckets = np.flatnonzero(bucket_scores)
        rng = np.random.default_rng(config.seed)
        vectors = np.zeros((len(buckets), config.dimensions))
        bias = np.zeros(2)
        output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2))
        if not len(buckets):
            return cls(
                featurizer,
                buckets,
                vectors,
                output,
                np.log(np.bincount(labels, minlength=2) + [1, 0.5]),
            )

        # Embeddings are vectors scaled by bucket score, so weakly supported subwords learn slowly and decay quickly.
        text_idx, feature_idx, feature_values = _build_sparse_features(
            texts, featurizer, buckets
        )
        scale = (
            bucket_scores[buckets]
            * len(texts)
            / (feature_values @ bucket_scores[buckets][feature_idx])
        )
        feature_values *= scale[feature_idx]
        sample_weights = 1 / (2 * np.bincount(labels)[labels])
        parameters = (vectors, output, bias)
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
        for step in range(1, config.steps + 1):
            feature_margins = vectors @ (output[:, 1] - output[:, 0])
            margins = (
                np.bincount(
                    text_idx, feature_values * feature_margins[feature_idx], len(texts)
                )
                + bias[1]
                - bias[0]
            )
            error = (_positive_class_probability(margins) - labels) * sample_weights
            logit_gradients = np.outer(
                np.bincount(
                    feature_idx, feature_values * error[text_idx], len(buckets)
                ),
                [-1, 1],
            )
            gradients = (
                logit_gradients @ output.T + config.weight_decay * vectors,
                vectors.T @ logit_gradients + config.weight_decay * output,
                error.sum() * np.array([-1, 1]),
            )
            for param, gradient, (exp_avg, exp_avg_sq) in zip(
                parameters, gradients, moments
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
                param -= (
                    config.learning_rate
                    * exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
                )
        return cls(
            featurizer,
            buckets,
            (vectors * scale[:, None]).astype(np.float32),
            output,
            bias,
        )


def _score_buckets(
    texts: Sequence[str],
    labels: np.ndarray,
    featurizer: SubwordFeaturizer,
    min_evidence: float,
) -> np.ndarray:
    """Return a conservative estimate of each bucket's class skew, or 0 where the skew may be due to chance."""
    doc_counts = np.zeros((2, 1 << featurizer.hash_bits), np.int32)
    for rows, text_idx, bucket_idx in featurizer.bags(texts):
        text_idx, bucket_idx, _ = _count_distinct_pairs(text_idx, bucket_idx)
        np.add.at(
            doc_counts.ravel(),
            labels[rows][text_idx] << featurizer.hash_bits | bucket_idx,
            np.int32(1),
        )
    scores = np.zeros(doc_counts.shape[1], np.float32)
    if (class_totals := doc_counts.sum(1)).all():
        candidates = np.flatnonzero(doc_counts[0] + doc_counts[1] > 1)
        neg_counts, pos_counts = doc_counts[:, candidates] + np.float32(0.5)
        log_ratio = np.log(
            pos_counts / neg_counts * (class_totals[0] / class_totals[1])
        )
        base_rate = class_totals[1] / class_totals.sum()
        abs_residual = np.abs(
            doc_counts[1, candidates] - base_rate * (neg_counts + pos_counts - 1)
        )
        std_error = np.sqrt((neg_counts + pos_counts) * base_rate * (1 - base_rate))
        scores[candidates] = log_ratio**2 * np.maximum(
            1 - (min_evidence * std_error + 1.5) / np.maximum(abs_residual, 1), 0
        )
        scores[candidates[np.abs(log_ratio) < 1]] = 0
    return scores


def _build_sparse_features(
    texts: Sequence[str], featurizer: SubwordFeaturizer, buckets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return COO arrays of text index, index into ``buckets``, and the bucket's relative frequency in the text."""
    bucket_to_feature = np.full(1 << featurizer.hash_bits, -1, np.int32)
    bucket_to_feature[buckets] = np.arange(len(buckets))
    parts = []
    for rows, text_idx, bucket_idx in featurizer.bags(texts):
        feature_idx = bucket_to_feature[bucket_idx]
        row_idx, col_idx, counts = _count_distinct_pairs(
            text_idx[feature_idx >= 0], feature_idx[feature_idx >= 0]
        )
        parts.append(
            (rows.start + row_idx, col_idx, counts / np.bincount(text_idx)[row_idx])
        )
    return tuple(map(np.concatenate, zip(*parts)))


def _count_distinct_pairs(
    text_idx: np.ndarray, item_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs = np.sort(text_idx.astype(np.int64) << 32 | item_idx)
    bounds = run_bounds(pairs)
    return pairs[bounds[:-1]] >> 32, pairs[bounds[:-1]] & 0xFFFFFFFF, np.diff(bounds)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> np.uint64(29)) * HASH_MULTIPLIER


def _positive_class_probability(margins: np.ndarray) -> np.ndarray:
    """Return the softmax probability of class 1, given the difference between the two logits."""
    return 0.5 + 0.5 * np.tanh(margins / 2)
