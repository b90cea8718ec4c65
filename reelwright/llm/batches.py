"""Helpers for processing Arrow batches as flat NumPy buffers on executors.

A ragged array is a pair of ``values`` and ``bounds``: item ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# An odd constant with well-distributed bits (2^64 divided by the golden ratio), for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB for the rest of the session, unless a limit is already configured.

    Each batch has several copies outside the executor heap, and text data does reach Spark's default limit of 64 MB.
    """
    spark.conf.set(_BATCH_BYTES, spark.conf.get(_BATCH_BYTES, "8m"))


def flatten(
    array: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """View a null-free string or binary array as a ragged array of ``dtype``, without copying its data."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per item."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to ragged array bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the item index of each value in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def split_into_chunks(
    lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split items into chunks of at most ``max_length`` and return each chunk's item index, offset and length."""
    chunk_counts = -(-lengths // max_length)
    item_indices = owners(chunk_counts)
    offsets = concat_ranges(0, chunk_counts) * max_length
    return (
        item_indices,
        offsets,
        np.minimum(lengths[item_indices] - offsets, max_length),
    )


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of items totalling at most ``max_size``. An oversized item gets its own slice."""
    bounds, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Apply :func:`slice_by_size` to the byte lengths of ``texts``."""
    return slice_by_size(np.diff(flatten(texts)[1]), max_bytes)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(run_bounds(batch[key].to_numpy())[-2])
        if last_group_start or (pending and pending[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
