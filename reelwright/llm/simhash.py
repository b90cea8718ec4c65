"""Group near-duplicate documents by SimHash, using a byte-position inverted index and a count filter.

Two fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte positions. Fingerprints
are therefore indexed by (position, byte), shared postings are counted per pair, and the Hamming distance is computed
only for pairs that share at least ``8 - d``.

There are only 2,048 posting lists, so enumerating all pairs in each would be quadratic. Instead, the index is
partitioned into *cells* by a blocking key made of a few byte positions, and each pair is counted in the cell for its
first matching positions. Oversized cells are split on one more position without losing any pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    struct,
)
from xxhash import xxh64_intdigest

from reelwright.llm.batches import owners, slice_by_size, use_small_batches
from reelwright.llm.documents import (
    KEY,
    annotate_documents,
    doc_id_from_key,
    key_columns,
    select_one_per_key,
    text_or_empty,
    exclude_by_keys,
)
from reelwright.operators.components import connected_components
from reelwright.operators.joins import SkewedLookupJoin, attach
from reelwright.sources.scratch import materialize, store

_SEED = 42
_POSITIONS = 8
_FIRST_CELL_POSITIONS = 3
_PAIRS_PER_BATCH = 1 << 20
_SHINGLES_PER_BATCH = 1 << 16


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_size: int = 512,
) -> DataFrame:
    """Add each document's 64-bit ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in the XXH64 hash of
    more than half of the shingles; text shorter than a shingle counts as one shingle. Fingerprints are linked if their
    Hamming distance is at most ``max_distance``. The search is exact, and ``cell_size`` only affects performance.

    Null text or text with no words has fingerprint 0 and is linked normally. Each row is grouped by its own text, even
    with duplicate ids, and a group with only null ids has a null ``component_id``. Empty input produces empty output.
    Other columns pass through unless their names collide with an added column.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance, cell_size)
    return annotate_documents(
        docs,
        members,
        lambda member: {
            "fingerprint": member["fingerprint"],
            "component_id": doc_id_from_key(member["leader"]["doc_key"]),
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_size: int = 512,
) -> DataFrame:
    """Keep only the row with the smallest id from each group found by :func:`group_near_duplicates`.

    Ties on id are broken by text hash. If both are equal, one of the tied rows is kept arbitrarily.
    """
    members = materialize(
        _assign_duplicate_groups(docs, shingle_words, max_distance, cell_size)
    )
    is_leader = struct(*KEY) == col("leader")
    is_duplicated = col("count") > 1
    unique_leaders = exclude_by_keys(docs, members.filter(~is_leader | is_duplicated))
    duplicated_leaders = store(members.filter(is_leader & is_duplicated).select(*KEY))
    if not duplicated_leaders.row_count:
        return unique_leaders
    return unique_leaders.union(select_one_per_key(docs, duplicated_leaders.rows))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_size: int
) -> DataFrame:
    """Return each document key's row count, fingerprint and ``leader`` (the smallest key in its group)."""
    use_small_batches(docs.sparkSession)

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    fingerprints = docs.select(
        *key_columns(),
        compute_fingerprints(text_or_empty().cast("binary")).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints.groupBy(*KEY, "fingerprint").count())
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*KEY)).alias("first"), count("*").alias("count")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(
            distinct.select("fingerprint"), max_distance, cell_size
        )
    )
    labelled = distinct.join(
        components.withColumnRenamed("node", "fingerprint").hint("merge"),
        "fingerprint",
        "left",
    )
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )
    leaders = labelled.groupBy("component").agg(
        F.min("first").alias("leader"), count("*").alias("count")
    )
    leader_lookup = SkewedLookupJoin(
        labelled.select("fingerprint", "component"), ["component"], leaders
    ).salted(leaders.drop("count"))
    return SkewedLookupJoin(fingerprints, ["fingerprint"], distinct).salted(
        leader_lookup.drop("component")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[i : i + _SHINGLES_PER_BATCH]
                    for i in range(start, start + width)
                )
            ),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.int32)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int = 512
) -> DataFrame:
    """Return edges ``(a, b)`` that transitively connect all distinct ``fingerprint`` values within ``max_distance``.

    Each task reduces its verified pairs to a spanning forest, so dense components produce few edges.
    """
    if not 0 <= max_distance < _POSITIONS:
        raise ValueError("max_distance must be from 0 to 7")
    min_matches = _POSITIONS - max_distance
    entries = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("mask"), lit(-1).alias("last")
    )
    blocking_key = ["mask", "agreed"]
    finalized = []
    for key_length in range(1, min_matches + 1):
        entries = _extend_blocking_key(entries, latest=key_length - 1 + max_distance)
        if _FIRST_CELL_POSITIONS <= key_length < min_matches:
            oversized_cells = store(
                entries.groupBy(*blocking_key).count().filter(col("count") > cell_size)
            )
            if not oversized_cells.row_count:
                break
            flagged = materialize(
                attach(entries, oversized_cells, blocking_key, "left")
            )
            finalized.append(flagged.filter(isnull("count")).drop("count"))
            entries = flagged.filter(isnotnull("count")).drop("count")
    # A cell holds at most cell_size fingerprints, or 256 ** max_distance once the blocking key reaches full length.
    cells = reduce(DataFrame.unionByName, finalized, entries).groupBy(
        *blocking_key, "last"
    )
    cells = cells.agg(collect_list("fingerprint").alias("members")).filter(
        size("members") > 1
    )
    return cells.mapInArrow(
        partial(_find_edges_in_cells, max_distance), "a long, b long"
    )


def _extend_blocking_key(entries: DataFrame, latest: int) -> DataFrame:
    """Explode each entry into one row per byte position that could be its next match with a near duplicate."""
    exploded = entries.withColumn(
        "last", explode(sequence(col("last") + 1, lit(latest)))
    )
    mask = expr("mask | shiftleft(255L, 8 * last)")
    return exploded.select(
        "fingerprint",
        "last",
        mask.alias("mask"),
        mask.bitwiseAND(col("fingerprint")).alias("agreed"),
    )


def _find_edges_in_cells(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for chunk in slice_by_size(sizes**2, _PAIRS_PER_BATCH):
            cells = batch[chunk]
            cell_ids = owners(sizes[chunk])
            fingerprints = cells["members"].flatten().to_numpy().view(np.uint64)
            key_lengths = (
                np.bitwise_count(cells["mask"].to_numpy().view(np.uint64)) // 8
            )
            matches_needed = (_POSITIONS - max_distance - key_lengths)[cell_ids]
            roots = np.arange(len(fingerprints))
            for a, b in _generate_candidate_pairs(
                fingerprints,
                cell_ids,
                cells["last"].to_numpy()[cell_ids],
                matches_needed,
            ):
                is_match = (
                    np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
                )
                _union_sets(roots, a[is_match], b[is_match])
            non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
            yield pa.record_batch(
                {
                    "a": fingerprints[non_roots].view(np.int64),
                    "b": fingerprints[roots[non_roots]].view(np.int64),
                }
            )


def _generate_candidate_pairs(
    fingerprints: np.ndarray,
    cell_ids: np.ndarray,
    last_positions: np.ndarray,
    matches_needed: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs within a cell that match in at least ``matches_needed`` byte positions after the blocking key."""
    members, positions = np.nonzero(
        (np.arange(_POSITIONS) > last_positions[:, None])
        & (matches_needed[:, None] > 0)
    )
    byte_values = (
        fingerprints.astype("<u8")
        .view(np.uint8)
        .reshape(-1, _POSITIONS)[members, positions]
    )
    posting_list_ids = (cell_ids[members] * _POSITIONS + positions) << 8 | byte_values
    if encoded_pairs := [
        a * len(fingerprints) + b
        for a, b in _iter_pairs_within_lists(posting_list_ids, members)
    ]:
        pairs, match_counts = np.unique(
            np.concatenate(encoded_pairs), return_counts=True
        )
        a, b = np.divmod(pairs, len(fingerprints))
        yield a[match_counts >= matches_needed[a]], b[match_counts >= matches_needed[a]]
    fully_matched = np.flatnonzero(matches_needed == 0)
    yield from _iter_pairs_within_lists(cell_ids[fully_matched], fully_matched)


def _iter_pairs_within_lists(
    list_ids: np.ndarray, members: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of members within each list, batched by increasing index gap."""
    order = np.argsort(list_ids, kind="stable")
    list_ids = np.append(list_ids[order], -1)
    members = members[order]
    indices, gap = np.arange(len(members)), 1
    while len(indices := indices[list_ids[indices] == list_ids[indices + gap]]):
        yield members[indices], members[indices + gap]
        gap += 1


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each pair in place. ``roots`` maps each member to the smallest index in its set."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a, b = a[is_disjoint], b[is_disjoint]
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
