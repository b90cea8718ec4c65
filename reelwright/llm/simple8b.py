"""Simple-8b word-aligned integer encoding, vectorized across blocks.

The top four bits of each little-endian 64-bit word select the layout of its 60-bit payload, with the first value in the
lowest bits. Selector 1 encodes a run of zeros. Selector 0 is an escape that refers to the next entry in a separate
array of values that are negative or wider than 60 bits. Words never span blocks, so decoding can start at any block
offset.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reelwright.llm.batches import lengths_to_bounds

WORD_DTYPE = "<u8"
# Number of values per word, indexed by selector. Each value takes 60 // count bits.
_VALUES_PER_SELECTOR = (1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
_ESCAPE_SELECTOR = 0
_PAYLOAD_BITS = 60


class EncodedBlocks(NamedTuple):
    """Encoded blocks. The offset arrays hold each block's start in ``words`` and ``escapes``, plus the end offset."""

    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray


def encode(values: np.ndarray, block_bounds: np.ndarray) -> EncodedBlocks:
    """Encode the blocks of a ragged array, greedily packing as many values as fit into each word."""
    best_selectors = _densest_selectors(values, block_bounds)
    steps = np.array(_VALUES_PER_SELECTOR, np.uint8)[best_selectors]
    is_word_start = np.zeros(len(values), bool)
    cursors = block_bounds[:-1]
    ends = block_bounds[1:]
    while (is_active := cursors < ends).any():
        cursors = cursors[is_active]
        ends = ends[is_active]
        is_word_start[cursors] = True
        cursors += steps[cursors]

    starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[starts]
    words = selectors.astype(WORD_DTYPE) << np.uint64(_PAYLOAD_BITS)
    for indices, slots, bits in _iter_selector_layouts(selectors):
        words[indices] |= np.bitwise_or.reduce(
            values[starts[indices] + slots].astype(np.uint64)
            << _bit_shifts(slots, bits)
        )
    escape_positions = starts[selectors == _ESCAPE_SELECTOR]
    word_offsets = np.searchsorted(starts, block_bounds)
    escape_offsets = np.searchsorted(escape_positions, block_bounds)
    return EncodedBlocks(
        words, word_offsets, values[escape_positions].astype("<i8"), escape_offsets
    )


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode any number of complete blocks. ``escapes`` must start at the first block's escape offset."""
    selectors = (words >> np.uint64(_PAYLOAD_BITS)).astype(np.uint8)
    bounds = lengths_to_bounds(np.array(_VALUES_PER_SELECTOR)[selectors])
    values = np.empty(bounds[-1], np.int64)
    for indices, slots, bits in _iter_selector_layouts(selectors):
        values[bounds[indices] + slots] = (
            words[indices] >> _bit_shifts(slots, bits)
        ) & np.uint64((1 << bits) - 1)
    escape_positions = bounds[:-1][selectors == _ESCAPE_SELECTOR]
    values[escape_positions] = escapes[: len(escape_positions)]
    return values


def count_escapes(words: np.ndarray) -> int:
    """Return the number of escaped values referenced by ``words``."""
    return int(np.count_nonzero(words >> np.uint64(_PAYLOAD_BITS) == _ESCAPE_SELECTOR))


def _densest_selectors(values: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary."""
    fit_counts = np.zeros(len(values), np.uint8)
    unsigned = (
        values if values.dtype.kind == "u" else values.astype(np.int64).view(np.uint64)
    )
    # `window_bits` is the bitwise OR of the next `window_size` values; `in_block` is true if they are all in one block.
    window_bits = unsigned
    in_block = np.ones(len(values), bool)
    window_size = 1
    continues_block = np.ones(len(values) + 1, bool)
    continues_block[block_bounds] = False
    for selector in range(len(_VALUES_PER_SELECTOR) - 1, _ESCAPE_SELECTOR, -1):
        count = _VALUES_PER_SELECTOR[selector]
        if step := count - window_size:
            window_bits = window_bits[:-step] | window_bits[step:]
            in_block = (
                in_block[:-step]
                & in_block[step:]
                & continues_block[step : step + len(window_bits)]
            )
            window_size = count
        fits = in_block & (window_bits < 1 << _PAYLOAD_BITS // count)
        if not fits.any():
            break
        fit_counts[: len(fits)] += fits
    # If a layout fits, so do all sparser ones, so the number of fitting layouts identifies the densest.
    return (len(_VALUES_PER_SELECTOR) - fit_counts) % len(_VALUES_PER_SELECTOR)


def _iter_selector_layouts(
    selectors: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield the word indices, slot indices (a column vector) and bits per slot for each non-escape selector in use."""
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        if selector != _ESCAPE_SELECTOR:
            count = _VALUES_PER_SELECTOR[selector]
            yield np.flatnonzero(selectors == selector), np.arange(count)[
                :, None
            ], _PAYLOAD_BITS // count


def _bit_shifts(slots: np.ndarray, bits: int) -> np.ndarray:
    return (slots * bits).astype(np.uint64)
