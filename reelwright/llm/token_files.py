"""Write and read a tokenised corpus, compressed with Simple-8b and ordered by document id.

A corpus is a directory of two Parquet tables, so it works on any file system and failed tasks leave no partial output:

* ``documents``, one file per ``shard``. A row has ``doc_id``, the document's token ``offset`` within its shard,
  ``n_tokens``, its Simple-8b ``words`` and ``escapes``, and ``block_offsets``: the first word of each block of
  :data:`IDS_PER_BLOCK` ids. The last three are little-endian binary, with 64-, 64- and 32-bit values respectively.
* ``shards``, with each shard's global offset ``first_token``. It is written last and marks the corpus as complete.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, lit

from reelwright.llm import simple8b
from reelwright.llm.batches import (
    to_binary_array,
    lengths_to_bounds,
    flatten,
    slice_by_size,
    split_into_chunks,
)
from reelwright.llm.documents import key_columns, text_or_empty
from reelwright.llm.tokenizing import ID_DTYPE, BroadcastEncoder, Vocabulary
from reelwright.operators.arrow_tasks import map_batches

IDS_PER_BLOCK = 256
_IDS_PER_BATCH = 1 << 18
_DOCUMENTS_SCHEMA = "shard int, doc_id long, offset long, n_tokens long, block_offsets binary, words binary, escapes binary"
_DECODED_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(docs: DataFrame, path: str, vocabulary: Vocabulary) -> None:
    """Tokenise each text in full, append the end id and write to ``path``, which must not already contain a corpus.

    Writes one shard per shuffle partition. A null or empty text encodes to just the end id. Rows are not deduplicated:
    null ids sort last, and duplicate ids are ordered by a hash of the text. Empty input produces an empty corpus.
    Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_texts = texts.orderBy(*key_columns())
    with closing(BroadcastEncoder(docs.sparkSession, vocabulary)) as encoder:
        encoded = map_batches(
            sorted_texts, partial(_encode_shard, encoder), _DOCUMENTS_SCHEMA
        )
        encoded.write.option("compression", "none").parquet(f"{path}/documents")

    shard_totals = (
        _read_documents(docs.sparkSession, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    # This unpartitioned window only processes one row per write task.
    first_token = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shard_totals.withColumn("first_token", first_token).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens``, and ``ids`` as little-endian uint32."""
    return map_batches(
        _read_documents_with_offsets(spark, path).drop("block_offsets"),
        _decode_documents,
        _DECODED_SCHEMA,
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at corpus offsets ``[start, stop)``, with the same schema as :func:`read_token_files`.

    Shards outside the range are skipped, and only the blocks that overlap it are decoded.
    """
    first_token = col("first_token")
    shards = spark.read.parquet(f"{path}/shards").filter(
        (first_token < stop) & (first_token + col("shard_tokens") > start)
    )
    min_shard, max_shard = shards.agg(F.min("shard"), F.max("shard")).first()
    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    docs_in_range = _read_documents_with_offsets(spark, path).filter(
        col("shard").between(lit(min_shard), lit(max_shard)) & overlaps
    )
    return map_batches(
        docs_in_range, partial(_decode_range, start, stop), _DECODED_SCHEMA
    )


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents")


def _read_documents_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    # Safe to broadcast: two numbers per file is smaller than the file listing the session already holds.
    shards = broadcast(
        spark.read.parquet(f"{path}/shards").select("shard", "first_token")
    )
    return (
        _read_documents(spark, path)
        .join(shards, "shard")
        .withColumn("start", col("first_token") + col("offset"))
    )


def _encode_shard(
    encoder: BroadcastEncoder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in batches:
        for rows, ids, bounds in encoder.encode(batch["text"]):
            block_to_doc, _, block_lengths = split_into_chunks(
                np.diff(bounds), IDS_PER_BLOCK
            )
            encoded = simple8b.encode(ids, lengths_to_bounds(block_lengths))
            first_blocks = lengths_to_bounds(np.bincount(block_to_doc))
            first_words = encoded.word_offsets[first_blocks]
            block_offsets = (
                encoded.word_offsets[:-1] - first_words[block_to_doc]
            ).astype("<u4")
            yield pa.record_batch(
                {
                    "shard": np.full(len(bounds) - 1, shard, np.int32),
                    "doc_id": batch["doc_id"][rows],
                    "offset": tokens_written + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "block_offsets": to_binary_array(block_offsets, first_blocks),
                    "words": to_binary_array(encoded.words, first_words),
                    "escapes": to_binary_array(
                        encoded.escapes, encoded.escape_offsets[first_blocks]
                    ),
                }
            )
            tokens_written += len(ids)


def _decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(batch["n_tokens"].to_numpy(), _IDS_PER_BATCH):
            sub_batch = batch[rows]
            ids = simple8b.decode(
                flatten(sub_batch["words"], simple8b.WORD_DTYPE)[0],
                flatten(sub_batch["escapes"], "<i8")[0],
            )
            bounds = lengths_to_bounds(sub_batch["n_tokens"].to_numpy())
            if len(ids) != bounds[-1]:
                raise ValueError(
                    f"damaged token file: {len(ids)} ids where {bounds[-1]} were written"
                )
            yield sub_batch.select(["doc_id", "start", "n_tokens"]).append_column(
                "ids", to_binary_array(ids.astype(ID_DTYPE), bounds)
            )


def _decode_range(
    start: int, stop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        starts, id_arrays = [], []
        for row in batch.to_pylist():
            local_start = max(start - row["start"], 0)
            local_stop = min(stop - row["start"], row["n_tokens"])
            words = np.frombuffer(row["words"], simple8b.WORD_DTYPE)
            offsets = np.append(np.frombuffer(row["block_offsets"], "<u4"), len(words))
            word_start = offsets[local_start // IDS_PER_BLOCK]
            word_stop = offsets[-(-local_stop // IDS_PER_BLOCK)]
            escapes = np.frombuffer(row["escapes"], "<i8")[
                simple8b.count_escapes(words[:word_start]) :
            ]
            starts.append(row["start"] + local_start)
            id_arrays.append(
                simple8b.decode(words[word_start:word_stop], escapes)[
                    local_start % IDS_PER_BLOCK :
                ][: local_stop - local_start].astype(ID_DTYPE)
            )
        lengths = list(map(len, id_arrays))
        ids = to_binary_array(np.concatenate(id_arrays), lengths_to_bounds(lengths))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "start": starts,
                "n_tokens": lengths,
                "ids": ids,
            }
        )
