"""Test that sequence packing places each token exactly once, fits the context window and needs little padding."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from reelwright.llm.batches import lengths_to_bounds
from reelwright.llm.packing import assemble_sequences, assign_pieces, with_offsets
from reelwright.llm.packing_plan import (
    enumerate_exact_packings,
    plan_sequences,
    solve_repeat_counts,
)
from tests.llm.corpus import documents, unpack_ids, generate_text, with_edge_case_rows


def test_enumerates_each_exact_packing_once():
    expected = [(6,), (5, 1), (4, 2), (4, 1, 1), (3, 3), (3, 2, 1), (2, 2, 2)]
    assert list(enumerate_exact_packings(6, 3, {1, 2, 3, 4, 5, 6}, 6)) == expected
    assert list(enumerate_exact_packings(6, 3, {2, 3, 5}, 6)) == [(3, 3), (2, 2, 2)]


@pytest.mark.parametrize("seed", range(5))
def test_repeat_counts_satisfy_nnls_optimality_conditions(seed):
    histogram = np.r_[0, np.random.default_rng(seed).exponential(1e4, 40).round()]
    packings = np.array(
        [
            (*packing, 0, 0)[:3]
            for packing in enumerate_exact_packings(40, 3, set(range(1, 41)), 40)
        ]
    )
    packing_matrix = np.array(
        [np.bincount(packing[packing > 0], minlength=41) for packing in packings]
    )
    repeat_counts = solve_repeat_counts(packings, histogram)
    gradient = packing_matrix @ (histogram - repeat_counts @ packing_matrix)
    assert (
        repeat_counts.min() >= 0
        and gradient.max() < 0.01
        and np.abs(gradient[repeat_counts > 0]).max() < 0.01
    )


def test_least_squares_finds_optimal_packing_missed_by_first_fit():
    plan = plan_sequences({4: 1000, 3: 2000}, 10)
    assert (plan.sequences, plan.solved) == (1000, 1000)


def test_least_squares_packs_pieces_shorter_than_a_third_of_the_window():
    histogram = {size: 100_000 // size for size in range(10, 80)}
    plan = plan_sequences(histogram, 256)
    assert plan.solved > 0.99 * plan.sequences
    assert (
        sum(size * count for size, count in histogram.items())
        > 0.999 * 256 * plan.sequences
    )


@examples(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 16), st.integers(0, 40)),
    st.sampled_from([None, 0, 3]),
)
def test_plan_places_each_unit_exactly_once(histogram, max_gap):
    plan = plan_sequences(histogram, 16, max_gap=max_gap)
    placed_units, sequence_lengths = [], Counter()
    for slot in plan.slots:
        assert max_gap is not None or slot.take == slot.size
        for i in range(slot.count):
            placed_units += [
                (slot.size, slot.first_piece + i, slot.skip + unit)
                for unit in range(slot.take)
            ]
            sequence_lengths[slot.first_sequence + i // slot.per_sequence] += slot.take
    expected_units = [
        (size, piece, unit)
        for size, count in histogram.items()
        for piece in range(count)
        for unit in range(size)
    ]
    assert sorted(placed_units) == sorted(expected_units)
    assert sorted(sequence_lengths) == list(range(plan.sequences)) and all(
        size <= 16 for size in sequence_lengths.values()
    )


@pytest.mark.parametrize(
    "sizes", [[129], [200, 255], range(1, 20), range(130, 257), range(1, 257)], ids=str
)
def test_plan_for_billions_of_pieces_has_few_slots_and_little_padding(sizes):
    histogram = {size: 10**10 // size + 7 * size for size in sizes}
    plan = plan_sequences(histogram, 256, max_gap=2)
    assert len(plan.slots) < 20_000
    assert (
        sum(size * count for size, count in histogram.items())
        > 0.99 * 256 * plan.sequences
    )


@pytest.mark.parametrize("window", [2048, 300])
def test_packing_preserves_tokens_and_fills_sequences(
    spark, any_scale, vocabulary, plain_ids, window
):
    rng = random.Random(8)
    rows = with_edge_case_rows(
        [
            *(
                generate_text(rng, rng.choice([450, rng.randrange(900)]))
                for _ in range(250)
            ),
            generate_text(rng, 60_000),
        ]
    )
    pieces_df = assign_pieces(
        documents(spark, rows), vocabulary, window=window, max_gap=window // 128
    )
    piece_rows = with_offsets(pieces_df).collect()

    tokens = [
        (piece, pos, token)
        for piece in piece_rows
        for pos, token in enumerate(unpack_ids(piece.ids), piece.start)
    ]
    expected = Counter(
        (doc_id, len(ids), *token)
        for doc_id, text in rows
        for ids in [plain_ids(text)]
        for token in enumerate(ids)
    )
    assert Counter((*piece[:2], pos, token) for piece, pos, token in tokens) == expected
    pieces_by_sequence = defaultdict(list)
    for piece in sorted(piece_rows, key=lambda piece: piece.offset):
        assert 4 * piece.length == len(piece.ids) > 0
        pieces_by_sequence[piece.sequence_id].append(piece)
    assert sorted(pieces_by_sequence) == list(range(len(pieces_by_sequence))) and len(
        tokens
    ) > 0.985 * window * len(pieces_by_sequence)

    for sequence in assemble_sequences(pieces_df, window=window, pad_id=9).collect():
        pieces = pieces_by_sequence.pop(sequence.sequence_id)
        assert [*(piece.offset for piece in pieces), sequence.n_tokens] == [
            *lengths_to_bounds([p.length for p in pieces])
        ]
        assert list(map(tuple, sequence.pieces)) == [
            (piece.doc_id, piece.start, piece.length) for piece in pieces
        ]
        padding = (
            []
            if sequence.n_tokens.bit_count() == 1
            else [9] * (window - sequence.n_tokens)
        )
        assert (
            unpack_ids(sequence.ids)
            == unpack_ids(b"".join(piece.ids for piece in pieces)) + padding
        )
        assert sequence.n_tokens <= window
    assert not pieces_by_sequence


@pytest.mark.parametrize(("count", "length"), [(4, 4), (5, 64)])
def test_sequence_with_power_of_two_length_is_not_padded(
    spark, vocabulary, count, length
):
    pieces_df = assign_pieces(
        documents(spark, [(doc_id, None) for doc_id in range(count)]),
        vocabulary,
        window=64,
    )
    (sequence,) = assemble_sequences(pieces_df, window=64).collect()
    assert unpack_ids(sequence.ids) == [1] * count + [0] * (length - count)
