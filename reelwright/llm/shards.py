"""Executor-side steps of :mod:`substring_dedup` and their output schemas."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from reelwright.llm.batches import (
    HASH_MULTIPLIER,
    to_binary_array,
    lengths_to_bounds,
    flatten,
    owners,
    slice_by_size,
    concat_ranges,
    run_bounds,
    split_into_chunks,
    rebatch_by_key,
)
from reelwright.llm.documents import KEY
from reelwright.llm.suffix_arrays import (
    compute_lcp_lengths,
    merge_runs,
    build_suffix_array,
    uint64_windows,
)

RUN_KEY_COLUMNS = ["bucket", "digest"]
SEGMENTS_SCHEMA = "doc_key long, text_key long, start int, windows int, anchor long, content int, recurs boolean"
SHARD_REPORT_SCHEMA = "doc_key long, text_key long, start int, end int, bucket long, passage binary, order binary"
MATCHES_SCHEMA = "bucket long, digest long, count long, first int, last int"
_MERGE_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class _Shard:
    """A contiguous byte range of a batch's concatenated documents, starting at offset ``origin``."""

    batch: pa.RecordBatch
    document_bounds: np.ndarray
    origin: int
    data: np.ndarray
    starts_window: np.ndarray

    def locate(self, positions: np.ndarray) -> dict[str, pa.Array]:
        """Map shard positions to document keys and offsets within those documents."""
        rows = (
            np.searchsorted(self.document_bounds, self.origin + positions, "right") - 1
        )
        start = pa.array(
            self.origin + positions - self.document_bounds[rows], pa.int32()
        )
        return {name: self.batch[name].take(rows) for name in KEY} | {"start": start}

    def report(
        self, starts: np.ndarray, ends: np.ndarray, **run_columns: pa.Array
    ) -> pa.RecordBatch:
        """Build one row per span: a duplicate within the shard or, if ``run_columns`` are given, a run to merge."""
        columns = self.locate(starts)
        columns["end"] = pa.array(
            columns["start"].to_numpy() + ends - starts, pa.int32()
        )
        for name, dtype in (
            ("bucket", pa.int64()),
            ("passage", pa.binary()),
            ("order", pa.binary()),
        ):
            columns[name] = run_columns.get(name, pa.nulls(len(starts), dtype))
        return pa.record_batch(columns)


@dataclass(frozen=True)
class ShardProcessor:
    """Runs the two passes over a task's document shards: anchor selection and suffix sorting."""

    window: int
    shard_bytes: int

    def shards(self, batch: pa.RecordBatch) -> Iterator[_Shard]:
        """Yield shards that overlap by ``window - 1`` bytes, so that each window belongs to exactly one shard."""
        data, bounds = flatten(batch["text"])
        for origin in range(
            0, len(data) - self.window + 1, self.shard_bytes - self.window + 1
        ):
            shard_data = data[origin : origin + self.shard_bytes]
            local_bounds = np.unique(np.clip(bounds - origin, 0, len(shard_data)))
            lengths = np.diff(local_bounds)
            tail_lengths = np.minimum(lengths, self.window - 1)
            mask_run_lengths = np.stack(
                [lengths - tail_lengths, tail_lengths], axis=1
            ).ravel()
            starts_window = np.tile([True, False], len(lengths)).repeat(
                mask_run_lengths
            )
            if starts_window.any():
                yield _Shard(batch, bounds, origin, shard_data, starts_window)

    def find_anchors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row per segment of consecutive windows that share an anchor, including a ``content`` hash.

        ``recurs`` is true if the anchor repeats within the segment, a necessary condition for duplicate windows in it.
        """
        ngram_size = max(1, self.window // 3)
        for shard in (shard for batch in batches for shard in self.shards(batch)):
            hashes = _ngram_hashes(shard.data, ngram_size)
            anchors = _sliding_minimum(hashes, self.window - ngram_size + 1)
            bounds = run_bounds(anchors, shard.starts_window[: len(anchors)])
            counts = np.diff(bounds) * shard.starts_window[bounds[:-1]]
            # Cap the segment size so that all of its windows overlap and their offsets fit in one byte.
            run_ids, offsets, window_counts = split_into_chunks(
                counts, min(self.window, 256)
            )
            starts = bounds[run_ids] + offsets
            columns = {
                "windows": window_counts.astype(np.int32),
                "anchor": anchors[starts].view(np.int64),
            }
            ngram_offsets = np.minimum(
                np.arange(0, 2 * self.window, ngram_size)[:, None],
                window_counts - 1 + self.window - ngram_size,
            )
            content_hashes = hashes[starts + ngram_offsets].sum(axis=0).astype(np.int32)
            lengths = window_counts + self.window - ngram_size
            is_anchor = hashes[concat_ranges(starts, lengths)] == np.repeat(
                anchors[starts], lengths
            )
            recurs = (
                np.diff(
                    np.searchsorted(
                        np.flatnonzero(is_anchor), lengths_to_bounds(lengths)
                    )
                )
                > 1
            )
            yield pa.record_batch(
                shard.locate(starts)
                | columns
                | {"content": content_hashes, "recurs": recurs}
            )

    def sort_suffixes(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate spans within each shard, and sorted runs for the segments that need merging."""
        for batch in batches:
            segment_structs = batch["stretches"].flatten()
            segments = {
                field.name: segment_structs.field(field.name).to_numpy()
                for field in segment_structs.type
            }
            rows = owners(batch["stretches"].value_lengths().fill_null(0).to_numpy())
            segments["start"] = segments["start"] + flatten(batch["text"])[1][rows]
            for shard in self.shards(batch):
                suffix_array, rank = build_suffix_array(shard.data)
                duplicates, is_first = self._equal_windows(shard, suffix_array, rank)
                # Merge only overlapping windows, since adjacent ones may belong to different documents.
                starts_span = np.diff(duplicates, prepend=-self.window) >= self.window
                yield shard.report(
                    duplicates[starts_span],
                    duplicates[np.roll(starts_span, -1)] + self.window,
                )
                yield self._sorted_runs(shard, rank, is_first, segments)

    def _equal_windows(
        self, shard: _Shard, suffix_array: np.ndarray, rank: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the shard's duplicate windows and a mask of one position per distinct window."""
        matches_previous = (
            compute_lcp_lengths(shard.data, suffix_array, rank) >= self.window
        )
        has_match = np.zeros(len(suffix_array), bool)
        has_match[rank[matches_previous]] = has_match[rank[matches_previous] - 1] = True
        positions = suffix_array[has_match]
        is_window = shard.starts_window[positions]
        group_ids = np.cumsum(~matches_previous[positions])[is_window]
        positions = positions[is_window]
        bounds = run_bounds(group_ids)
        is_first = shard.starts_window.copy()
        is_first[np.delete(positions, bounds[:-1])] = False
        return (
            np.sort(positions[np.repeat(np.diff(bounds) > 1, np.diff(bounds))]),
            is_first,
        )

    def _sorted_runs(
        self,
        shard: _Shard,
        rank: np.ndarray,
        is_first: np.ndarray,
        segments: dict[str, np.ndarray],
    ) -> pa.RecordBatch:
        in_range = slice(
            *np.searchsorted(
                segments["start"],
                [shard.origin - self.window, shard.origin + len(shard.data)],
            )
        )
        segment_starts, window_counts, anchors, bucket_counts = (
            segments[name][in_range]
            for name in ("start", "windows", "anchor", "buckets")
        )
        low, high = (
            np.clip(bound - shard.origin, 0, len(shard.data))
            for bound in (segment_starts, segment_starts + window_counts)
        )
        positions = concat_ranges(low, high - low)
        segment_ids = owners(high - low)[is_first[positions]]
        positions = positions[is_first[positions]]

        bucket_ids = anchors[segment_ids]
        if (bucket_counts > 1).any():
            bucket_ids += (_ngram_hashes(shard.data, self.window)[positions] >> 1).view(
                np.int64
            ) % bucket_counts[segment_ids]
        sort_order = np.lexsort((bucket_ids, segment_ids))
        positions = positions[sort_order]
        bucket_ids = bucket_ids[sort_order]
        bounds = run_bounds(segment_ids, bucket_ids)
        run_ids = owners(np.diff(bounds))
        starts = positions[bounds[:-1]]
        ends = positions[bounds[1:] - 1] + self.window
        offsets = np.sort(
            run_ids << 32 | rank[positions] << 8 | positions - starts[run_ids]
        ).astype(np.uint8)
        passages = to_binary_array(
            shard.data[concat_ranges(starts, ends - starts)],
            lengths_to_bounds(ends - starts),
        )
        return shard.report(
            starts,
            ends,
            bucket=pa.array(bucket_ids[bounds[:-1]]),
            passage=passages,
            order=to_binary_array(offsets, bounds),
        )


def match_runs(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the offsets of the first and last shared window of each run that shares windows with another run."""
    for batch in rebatch_by_key(batches, "bucket"):
        bucket_bounds = run_bounds(batch["bucket"].to_numpy())
        for chunk in slice_by_size(
            np.diff(flatten(batch["order"])[1][bucket_bounds]), _MERGE_BATCH_SIZE
        ):
            runs = batch[bucket_bounds[chunk.start] : bucket_bounds[chunk.stop]]
            (data, passage_bounds), (offsets, bounds) = flatten(
                runs["passage"]
            ), flatten(runs["order"])
            lengths = np.diff(bounds)
            prefixes = sliding_window_view(data, window)[
                np.repeat(passage_bounds[:-1], lengths) + offsets
            ]
            is_shared = merge_runs(
                prefixes, lengths, run_bounds(runs["bucket"].to_numpy())
            )
            is_shared |= np.repeat(runs["count"].to_numpy() > 1, lengths)
            first = np.minimum.reduceat(
                np.where(is_shared, offsets, np.int32(256)), bounds[:-1]
            )
            last = np.maximum.reduceat(
                np.where(is_shared, offsets, np.int32(-1)), bounds[:-1]
            )
            columns = {name: runs[name] for name in (*RUN_KEY_COLUMNS, "count")} | {
                "first": first,
                "last": last,
            }
            yield pa.record_batch(columns).filter(last >= 0)


def _ngram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` bytes by repeatedly combining the hashes of two shorter n-grams."""
    hashed_length = min(length, 8)
    hashes = uint64_windows(data)[: len(data) - hashed_length + 1] << np.uint64(
        64 - 8 * hashed_length
    )
    while True:
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(31)
        if not (step := min(hashed_length, length - hashed_length)):
            return hashes
        hashes = hashes[:-step] * HASH_MULTIPLIER + hashes[step:]
        hashed_length += step


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
