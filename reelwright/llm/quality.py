"""Filter out low-quality documents using two fixed rules and a decision list learned from labelled examples."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, greatest, lit, struct

from reelwright.llm.batches import use_small_batches
from reelwright.llm.decision_lists import DecisionList, learn_decision_list
from reelwright.llm.documents import (
    with_derived_columns,
    unique_column_name,
    text_or_empty,
)
from reelwright.llm.examples import SampleLimits, sample_labelled_texts

# The byte values included in each count. A code point is counted by its leading byte.
_BYTE_CLASSES = {
    "word_chars": bytes(
        {*range(0x80), *range(0xC0, 0x100)} - set(string.whitespace.encode())
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_COUNT_COLUMNS = (
    *_BYTE_CLASSES,
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)
_REPORTED_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Ratio features available to the learned rules, as (numerator, denominator). Raw text length is not a feature.
_STATISTICS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}
_WINDOW_WORDS = 5
_SEGMENT_WORDS = 100

MIN_WORDS = 10
DEFAULT_SAMPLE = SampleLimits(texts=40_000, total_bytes=512 << 20)


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample: SampleLimits = DEFAULT_SAMPLE,
    min_precision: float = 0.9,
) -> DecisionList:
    """Learn rules that match the documents whose ``quality`` in ``labels`` is 0 rather than 1.

    Rules are fitted on the statistics of labelled texts, capped by ``sample``; see :func:`sample_labelled_texts` for
    how null, duplicate and conflicting labels are handled. If either class has no examples, the decision list is empty
    and rejects nothing.
    """
    metrics = measure(sample_labelled_texts(docs, labels, "quality", sample))
    # Ratios are not meaningful for very short texts, which fail the base rules anyway.
    metrics = metrics.filter(col("n_words") >= MIN_WORDS)
    table = (
        metrics.select("text_key", "label", "statistics.*")
        .toArrow()
        .sort_by("text_key")
    )
    features = np.rec.fromarrays(
        [table[name].to_numpy() for name in _STATISTICS], names=list(_STATISTICS)
    )
    return learn_decision_list(
        features, table["label"].to_numpy() == 0, min_precision=min_precision
    )


def measure(docs: DataFrame) -> DataFrame:
    """Add counts over the full text, and a ``statistics`` struct with the ratios used by the learned rules.

    * ``n_words``: runs of characters other than ASCII whitespace. ``word_chars``: code points in those words.
    * ``n_symbols``: characters in ``#*$%&|<>``.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    """
    use_small_batches(docs.sparkSession)
    counts_udf = arrow_udf(
        _compute_text_counts, ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    )

    def build_columns(counts: Column) -> dict[str, Column]:
        ratios = (
            (counts[numerator] / greatest(counts[denominator], lit(1))).alias(name)
            for name, (numerator, denominator) in _STATISTICS.items()
        )
        return {name: counts[name] for name in _REPORTED_COLUMNS} | {
            "statistics": struct(*ratios)
        }

    return with_derived_columns(
        docs, counts_udf(text_or_empty().cast("binary")), build_columns
    )


def evaluate_quality(
    docs: DataFrame,
    rules: DecisionList,
    *,
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = 20,
) -> DataFrame:
    """Add the columns from :func:`measure`, plus ``base_failed``, ``rejected_by`` and ``kept``.

    ``base_failed`` flags documents with fewer than ``min_words`` words or more than ``max_repeated_percent`` percent
    repeated words. ``rejected_by`` is the text of the first matching learned rule. ``kept`` is true if neither applies.

    Null or empty text has zero counts and fails the base rules. Rows are evaluated independently, so ids may be null or
    duplicated. Threshold comparisons are strict. Empty input returns an empty DataFrame. Other columns pass through,
    unless their names collide with an added column.
    """
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeated_percent * n_words
    )
    rejected_by = expr(rules.sql("statistics"))
    return measure(docs).withColumns(
        {
            "base_failed": base_failed,
            "rejected_by": rejected_by,
            "kept": ~base_failed & rejected_by.isNull(),
        }
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the input rows that pass :func:`evaluate_quality`, unchanged."""
    row = unique_column_name(docs, "_row")
    return (
        evaluate_quality(docs.select(struct("*").alias(row), "text"), rules)
        .filter("kept")
        .select(f"{row}.*")
    )


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    class_masks = np.array(
        [
            np.bincount(list(byte_values), minlength=256)
            for byte_values in _BYTE_CLASSES.values()
        ]
    )
    counts = np.zeros((len(_COUNT_COLUMNS), len(texts)), np.int64)
    for row, value in enumerate(texts):
        text = value.as_py()
        words = text.split()
        lines = list(filter(bytes.strip, text.split(b"\n")))
        counts[:, row] = (
            *class_masks @ np.bincount(np.frombuffer(text, np.uint8), minlength=256),
            *(len(words), _count_distinct_words(words), _count_repeated_words(words)),
            *(len(lines), len(lines) - len(set(lines))),
        )
    return pa.StructArray.from_arrays(list(counts), _COUNT_COLUMNS)


def _count_distinct_words(words: list[bytes]) -> int:
    """Sum distinct word counts over fixed-size segments, since a full text's type-token ratio falls with its length."""
    return sum(
        len(set(words[start : start + _SEGMENT_WORDS]))
        for start in range(0, len(words), _SEGMENT_WORDS)
    )


def _count_repeated_words(words: list[bytes]) -> int:
    if len(words) <= _WINDOW_WORDS:
        return 0
    ngrams = zip(*(words[offset:] for offset in range(_WINDOW_WORDS)))
    first_seen = np.fromiter(map({}.setdefault, ngrams, range(len(words))), np.int64)
    repeat_starts = np.flatnonzero(np.bincount(first_seen)[first_seen] > 1)
    return int(
        np.minimum(np.diff(repeat_starts, append=len(words)), _WINDOW_WORDS).sum()
    )
