"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from reelwright.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.llm.plain import (
    find_hamming_pairs,
    naive_simhash_groups,
    fingerprint,
    find_components,
)
from tests.support import assert_rows, make_df


def collect_simhash_groups(spark, rows):
    grouped_rows = group_near_duplicates(documents(spark, rows)).collect()
    return [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in grouped_rows
    ]


@pytest.fixture(scope="module")
def drifting_copies():
    rng, texts = random.Random(4), []
    for _ in range(6):
        words = generate_text(rng, 700).split()
        for _ in range(15):
            words[rng.randrange(700)] = generate_text(rng, 1)
            texts.append(rng.choice([" ", "\n\t"]).join(words))
    rng.shuffle(texts)
    return [*with_edge_case_rows(texts), (None, "nobody has this")]


def test_transitive_near_duplicate_groups_match_reference(
    spark, any_scale, drifting_copies
):
    expected = list(naive_simhash_groups(drifting_copies))
    assert (
        len({group_id for *_, group_id in expected})
        < len({simhash for _, simhash, _ in expected}) - 20
    )
    assert_rows(collect_simhash_groups(spark, drifting_copies), expected)


def test_keeps_exactly_one_row_per_group(spark, drifting_copies):
    rows = [*drifting_copies, *[(777, "a row that is repeated")] * 3]
    deduped_rows = drop_near_duplicates(documents(spark, rows)).collect()
    assert set(map(tuple, deduped_rows)) <= set(rows)
    min_id_by_hash = {
        simhash: group_id for _, simhash, group_id in naive_simhash_groups(rows)
    }
    component_by_hash = find_components(
        min_id_by_hash, find_hamming_pairs(min_id_by_hash, 2)
    )
    expected = {
        (component_by_hash[simhash], doc_id)
        for simhash, doc_id in min_id_by_hash.items()
    }
    assert Counter(
        (component_by_hash[fingerprint(row.text)], row.doc_id) for row in deduped_rows
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(2, 512), (2, 3), (0, 3), (3, 20), (6, 512)]
)
def test_connected_components_match_reference_for_any_cell_size(
    spark, distance, cell_size
):
    rng, fingerprints = random.Random(distance), set()
    for base_hash in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]:
        bits = rng.choice([range(64), range(48, 64), range(10)])
        fingerprints |= {
            base_hash ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(4)))
            for _ in range(7)
        }
    signed_df = make_df(
        spark,
        zip(np.array(list(fingerprints), np.uint64).view(np.int64).tolist()),
        "fingerprint long",
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_near_duplicate_edges(signed_df, distance, cell_size).collect()
    ]
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, find_hamming_pairs(fingerprints, distance)
    )


def test_fingerprint_includes_end_of_long_text_and_zeroes_tied_bits(spark):
    rows = [
        (1, "ab " * 70_000 + "cd " * 70_003),
        (2, "cd cd cd"),
        (3, "one two three four"),
    ]
    assert_rows(collect_simhash_groups(spark, rows), naive_simhash_groups(rows))
    assert fingerprint(rows[0][1]) == fingerprint(rows[1][1])
