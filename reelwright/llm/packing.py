"""Pack tokenised documents into fixed-length training sequences, keeping padding and document splits low.

:func:`assign_pieces` assigns each piece of a document to a sequence, :func:`with_offsets` computes its offset in that
sequence, and :func:`assemble_sequences` builds the padded sequences. Token ids are stored as binary, in little-endian
uint32.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from reelwright.llm.batches import (
    to_binary_array,
    lengths_to_bounds,
    concat_ranges,
    split_into_chunks,
)
from reelwright.llm.documents import text_or_empty
from reelwright.llm.packing_plan import Slot, plan_sequences
from reelwright.llm.tokenizing import BroadcastEncoder, Vocabulary
from reelwright.operators.arrow_tasks import map_batches
from reelwright.operators.joins import attach
from reelwright.sources.scratch import materialize, store

_ID_BYTES = 4
_MAX_SIZES = 512
_PIECES_SCHEMA = "doc_id long, doc_tokens long, start long, length long, ids binary, size long, task int, number long"


def assign_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    window: int = 2048,
    depth: int = 3,
    max_gap: int | None = 16
) -> DataFrame:
    """Tokenise the documents, split them into pieces and assign each piece to a sequence of at most ``window`` tokens.

    Documents are split every ``window`` tokens. Piece lengths are rounded up into at most 512 size buckets, and the
    packing plan is solved on their histogram with combinations of up to ``depth`` pieces. A leftover piece may be split
    again to fill a gap of more than ``max_gap`` tokens; None disables this.

    Returns one row per piece: ``doc_id``, ``doc_tokens``, its ``start`` and ``length`` in the document, its ``ids``, a
    zero-based ``sequence_id``, and ``place``, the sort key within the sequence. Each token belongs to exactly one
    piece.

    Null or empty text yields only the end token. Every row is packed, regardless of its id and including duplicates.
    Pieces of equal size are assigned in input order. Empty input returns an empty DataFrame. Other columns are ignored.
    """
    unit = -(-window // _MAX_SIZES)
    capacity = window // unit
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    with closing(BroadcastEncoder(docs.sparkSession, vocabulary)) as encoder:
        pieces = materialize(
            map_batches(
                texts,
                partial(_split_into_pieces, encoder, window, unit),
                _PIECES_SCHEMA,
            )
        )

    # Pieces are numbered per size within each task. One offset per (size, task) converts these to global indices.
    task_offset = F.sum("count").over(Window.partitionBy("size").orderBy("task")) - col(
        "count"
    )
    task_counts = store(
        pieces.groupBy("size", "task").count().withColumn("earlier", task_offset)
    )
    histogram = dict(task_counts.rows.groupBy("size").sum("count").collect())
    plan = plan_sequences(
        histogram, capacity, depth, None if max_gap is None else max_gap // unit
    )
    slots = pa.table(
        list(np.array(plan.slots, np.int64).reshape(-1, len(Slot._fields)).T),
        names=Slot._fields,
    )

    numbered = attach(
        pieces, task_counts.select("size", "task", "earlier"), ["size", "task"]
    )
    index_in_slot = col("earlier") + col("number") - col("first_piece")
    # The plan is small enough to broadcast: tens of slots per size, regardless of the number of pieces.
    with_slots = numbered.join(
        broadcast(docs.sparkSession.createDataFrame(slots)), "size"
    )
    skip_tokens = col("skip") * unit
    is_tail = col("skip") + col("take") == col("size")
    length = when(is_tail, col("length") - skip_tokens).otherwise(col("take") * unit)
    return with_slots.filter(
        (index_in_slot >= 0) & (index_in_slot < col("count"))
    ).select(
        "doc_id",
        "doc_tokens",
        (col("start") + skip_tokens).alias("start"),
        length.alias("length"),
        substring("ids", skip_tokens * _ID_BYTES + 1, length * _ID_BYTES).alias("ids"),
        (
            col("first_sequence")
            + call_function("div", index_in_slot, col("per_sequence"))
        ).alias("sequence_id"),
        struct(-col("take"), "size", "skip", index_in_slot + col("first_piece")).alias(
            "place"
        ),
    )


def with_offsets(pieces: DataFrame) -> DataFrame:
    """Replace ``place`` with each piece's ``offset`` in its sequence. Drop ``ids`` first to avoid shuffling them."""
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("place")
    )
    return pieces.withColumn("offset", end_offset - col("length")).drop("place")


def assemble_sequences(
    pieces: DataFrame, *, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``n_tokens``, the ordered ``pieces`` (for attention masks) and the padded ``ids``.

    Sequences are padded to ``window``, except those whose length is a power of two, which can be batched as is.
    """
    sorted_pieces = sort_array(
        collect_list(struct("place", "doc_id", "start", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(window - col("n_tokens"))
        .cast("int")
    )
    id_chunks = concat(
        col("pieces.ids"),
        array_repeat(lit(pad_id.to_bytes(_ID_BYTES, "little")), pad_length),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        transform("pieces", lambda piece: piece.dropFields("place", "ids")).alias(
            "pieces"
        ),
        # Casting between binary and string preserves the bytes.
        array_join(id_chunks.cast("array<string>"), "").cast("binary").alias("ids"),
    )


def _split_into_pieces(
    encoder: BroadcastEncoder, window: int, unit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    capacity = window // unit
    running_counts = np.zeros(capacity + 1, np.int64)
    for batch in batches:
        for rows, ids, bounds in encoder.encode(batch["text"]):
            doc_index, start, length = split_into_chunks(np.diff(bounds), window)
            size = np.minimum(-(-length // unit), capacity)
            counts = np.bincount(size, minlength=len(running_counts))
            piece_index = np.empty_like(size)
            piece_index[np.argsort(size, kind="stable")] = concat_ranges(
                running_counts, counts
            )
            running_counts += counts
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc_index),
                    "doc_tokens": np.diff(bounds)[doc_index],
                    "start": start,
                    "length": length,
                    "ids": to_binary_array(ids, lengths_to_bounds(length)),
                    "size": size,
                    "task": np.full(len(size), partition_id, np.int32),
                    "number": piece_index,
                }
            )
