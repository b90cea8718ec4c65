"""Build suffix arrays and longest common prefix (LCP) lengths per shard, and merge sorted suffixes across shards."""

import numpy as np

from reelwright.llm.batches import owners

# A group, a rank and a position must fit in one 63-bit sort key.
MAX_SHARD_BYTES = (1 << 21) - 1
_SMALL_PAIR_COUNT = 48


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each offset, including the end offset, as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def build_suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the rank of each position, using Larsson-Sadakane prefix doubling.

    Suffixes are first grouped by as many symbols of the compacted alphabet as fit in a word. Each iteration then splits
    only the groups that are still tied, by the group of the suffix ``depth`` bytes ahead, which doubles the depth.
    """
    size = len(data)
    position_bits = size.bit_length()
    codes = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint16)
    symbol_bits = max(1, int(codes[-1]).bit_length())
    depth = (63 - position_bits) // symbol_bits
    symbols = np.concatenate([codes[data], np.zeros(depth, np.uint16)])
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + size]

    # A group's id is its first slot in the suffix array (1-based). Group 0 is the empty suffix.
    group_by_position = np.zeros(size + 1, np.int32)
    positions = np.arange(size)
    slots = np.arange(1, size + 1, dtype=np.int32)
    while len(positions):
        keys <<= position_bits
        keys |= positions
        keys.sort()
        positions = keys & ((1 << position_bits) - 1)
        keys >>= position_bits
        is_group_start = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        groups = np.maximum.accumulate(slots * is_group_start[:-1])
        group_by_position[positions] = groups
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        positions, slots = positions[tied], slots[tied]
        keys = (
            groups[tied].astype(np.int64) << position_bits
            | group_by_position[positions + depth]
        )
        depth *= 2

    rank = group_by_position[:size] - 1
    suffix_array = np.empty(size, np.int32)
    suffix_array[rank] = np.arange(size, dtype=np.int32)
    return suffix_array, rank


def compute_lcp_lengths(
    data: np.ndarray, suffix_array: np.ndarray, rank: np.ndarray
) -> np.ndarray:
    """Return, in text order, the LCP length in bytes of each suffix and its predecessor in the suffix array.

    By Kasai's lemma, the end offset of the common prefix never decreases in text order. It is unchanged where the
    predecessor has also just advanced by one byte, so bytes are compared only at the remaining positions.
    """
    size = len(data)
    predecessor = np.append(suffix_array, np.int32(size))[rank - 1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessor[1:] == predecessor[:-1] + 1) & (
        data[:-1] == data.take(predecessor[:-1], mode="clip")
    )
    irreducible = np.flatnonzero(~is_reducible)
    ends = np.zeros(size, np.int32)
    ends[irreducible] = irreducible + _match_lengths(
        data, irreducible, predecessor[irreducible].astype(np.int64)
    )
    return np.maximum.accumulate(ends) - np.arange(size, dtype=np.int32)


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    windows = uint64_windows(data)

    def count_matching_bytes(left_pos: np.ndarray, right_pos: np.ndarray) -> np.ndarray:
        diff_bits = windows[left_pos] ^ windows[right_pos]
        return np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3

    max_lengths = len(data) - np.maximum(left, right)
    lengths = count_matching_bytes(left, right).astype(np.int64)
    active_pairs = np.flatnonzero((lengths == 8) & (max_lengths > 8))
    offset = 8
    while len(active_pairs) > _SMALL_PAIR_COUNT:
        matched_bytes = count_matching_bytes(
            left[active_pairs] + offset, right[active_pairs] + offset
        )
        lengths[active_pairs] += matched_bytes
        offset += 8
        active_pairs = active_pairs[
            (matched_bytes == 8) & (max_lengths[active_pairs] > offset)
        ]
    for pair in active_pairs:
        mismatches = (
            data[left[pair] :][: max_lengths[pair]]
            != data[right[pair] :][: max_lengths[pair]]
        )
        lengths[pair] = mismatches.argmax() if mismatches.any() else max_lengths[pair]
    return np.minimum(lengths, max_lengths)


def merge_runs(
    prefixes: np.ndarray, run_lengths: np.ndarray, group_bounds: np.ndarray
) -> np.ndarray:
    """Merge each group's sorted runs and return a mask of the prefixes that also occur in another run of their group.

    ``prefixes`` has one row of bytes per suffix, with runs concatenated and each strictly ascending. ``group_bounds``
    partitions the runs into groups. Runs are merged pairwise by searching one in the other, in all groups at once:
    each key starts with the id of its pair of runs, so a single binary search covers every pair.
    """
    runs_per_group = np.diff(group_bounds)
    run_idx = owners(run_lengths)
    group_idx = owners(runs_per_group)[run_idx]
    first_run = group_bounds[group_idx]
    keys = np.empty(
        len(prefixes), [("pair", ">u4"), ("prefix", np.uint8, prefixes.shape[1:])]
    )
    keys["prefix"] = prefixes
    byte_keys = keys.view(f"S{keys.itemsize}")

    is_duplicate = np.zeros(len(prefixes), bool)
    merged, width = np.arange(len(prefixes)), 1
    while len(merged := merged[runs_per_group[group_idx[merged]] > width]):
        merged_run_idx = (run_idx[merged] - first_run[merged]) // width
        keys["pair"][merged] = first_run[merged] + merged_run_idx // 2
        left = merged[merged_run_idx % 2 == 0]
        right = merged[merged_run_idx % 2 == 1]
        right_keys = byte_keys[right]
        insertion_points = np.searchsorted(byte_keys[left], right_keys)
        candidates = left.take(insertion_points, mode="clip")
        is_match = byte_keys[candidates] == right_keys
        is_duplicate[candidates[is_match]] = is_duplicate[right[is_match]] = True
        merged = np.insert(left, insertion_points[~is_match], right[~is_match])
        width *= 2
    return is_duplicate
