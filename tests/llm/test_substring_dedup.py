"""Test suffix arrays against a naive sort, and substring deduplication against brute-force window counts."""

import random
from itertools import pairwise
from os.path import commonprefix
from string import ascii_letters

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from reelwright.llm.batches import lengths_to_bounds
from reelwright.llm.substring_dedup import remove_repeated_substrings
from reelwright.llm.suffix_arrays import (
    compute_lcp_lengths,
    merge_runs,
    build_suffix_array,
)
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.llm.plain import naive_substring_dedup
from tests.support import assert_rows, measured, settings


def assert_matches_reference(spark, rows, min_bytes=200, **options):
    result = remove_repeated_substrings(
        documents(spark, rows), min_bytes=min_bytes, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(list, row.removed)), bytes(row.kept))
        for row in result
    ]
    assert_rows(actual, naive_substring_dedup(rows, min_bytes))


@examples(max_examples=300, deadline=None, database=None)
@given(
    st.one_of(
        st.binary(min_size=1),
        st.lists(st.sampled_from(b"\0a\xff"), min_size=1).map(bytes),
    ),
    st.integers(1, 9),
)
def test_suffix_and_lcp_arrays_match_naive_sort(unit, repeats):
    text = (unit * repeats + b"a") * repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array, rank = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(commonprefix([text[left:], text[right:]]))
        for left, right in pairwise(suffix_array)
    ]
    assert compute_lcp_lengths(data, suffix_array, rank)[suffix_array].tolist() == [
        0,
        *expected_lcp,
    ]


@examples(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sets(st.tuples(*[st.sampled_from([0, 1, 200])] * 3), min_size=1),
            min_size=1,
        ),
        min_size=1,
    )
)
def test_merge_runs_flags_duplicate_prefixes_within_each_group(groups):
    runs = [(group, sorted(run)) for group in groups for run in group]
    prefixes = np.array([prefix for _, run in runs for prefix in run], np.uint8)
    is_duplicate = merge_runs(
        prefixes,
        np.array([len(run) for _, run in runs]),
        lengths_to_bounds(list(map(len, groups))),
    )
    assert is_duplicate.tolist() == [
        sum(prefix in other for other in group) > 1
        for group, run in runs
        for prefix in run
    ]


def test_match_requires_min_bytes_within_document_boundaries(spark):
    rng = random.Random(0)
    long_text, short_text, split_text = (
        "".join(rng.choices("abcdefgh", k=length)) for length in (200, 199, 200)
    )
    rows = [
        (1, f"<{long_text}>"),
        (2, long_text),
        (3, f"[{short_text}]"),
        (4, short_text),
        (5, split_text[:90]),
        (6, split_text[90:]),
        (7, split_text),
    ]
    deduped_df = remove_repeated_substrings(
        documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    )
    assert_rows(deduped_df.select("doc_id", "text"), [(1, "<>"), (2, ""), *rows[2:]])


def test_splitting_multibyte_character_keeps_exact_bytes_and_valid_text(spark):
    deduped_df = remove_repeated_substrings(
        documents(spark, [(1, "abcé"), (2, "abcè")]), min_bytes=4
    )
    assert_rows(
        deduped_df.select("text", "kept"), [("\ufffd", b"\xa9"), ("\ufffd", b"\xa8")]
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"shard_bytes": 700, "bucket_windows": 150}],
    ids=["default", "tiny shards"],
)
def test_removes_injected_duplicates_exactly(spark, any_scale, options):
    rng = random.Random(2)
    passages = [generate_text(rng, n_words) for n_words in (15, 34, 36, 60, 150)]
    texts = [
        generate_text(rng, rng.randrange(80))
        + rng.choice(passages)
        + generate_text(rng, rng.randrange(80))
        for _ in range(70)
    ]
    texts += [texts[0]] * 30 + [
        "a" * 200,
        "b" * 201,
        "ha " * 500,
        "\0" * 450,
        generate_text(rng, 50) * 2,
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_matches_reference(spark, with_edge_case_rows(texts), **options)


@pytest.mark.parametrize("min_bytes", [1, 12, 300])
def test_custom_min_bytes_matches_reference_on_two_letter_alphabet(spark, min_bytes):
    rng = random.Random(min_bytes)
    source = "".join(rng.choices("ab", k=9000))
    texts = [
        source[start : start + rng.randrange(3 * min_bytes + 60)]
        for start in rng.sample(range(9000), 40)
    ]
    assert_matches_reference(
        spark,
        with_edge_case_rows(texts),
        min_bytes,
        shard_bytes=3 * min_bytes + 20,
        bucket_windows=200,
    )


def test_finds_all_matches_in_documents_spanning_multiple_shards(spark):
    rng = random.Random(3)
    text = generate_text(rng, 110_000)
    assert_matches_reference(
        spark, [(1, text + text[1000:1300]), (2, text[200_000:300_000])]
    )


@pytest.mark.parametrize("period", [7, 10])
def test_finds_self_overlapping_repeats_at_any_shard_boundary(spark, period):
    rng = random.Random(period)
    rows = [
        (doc_id, "".join(rng.sample(ascii_letters, period)) * (210 // period))
        for doc_id in range(211)
    ]
    rng.shuffle(rows)
    # Shards start 211 bytes apart, so the boundary shifts by one byte in each successive 210-byte text.
    # The join sorts the texts, so the second pass sees different shard boundaries from the first.
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert_matches_reference(spark, rows, shard_bytes=410)


def test_duplicate_documents_do_not_mark_anchors_as_skewed(spark):
    text = generate_text(random.Random(4), 300)
    with measured(spark) as metrics:
        assert_matches_reference(
            spark,
            [(doc_id, text) for doc_id in range(300)],
            shard_bytes=2000,
            bucket_windows=500,
        )
    assert metrics["outputRecords"] < 300 * len(text) / 20
