"""Predefined queries. Each takes a SparkSession and a data directory, and returns results for every document in it.

The directory contains ``documents.parquet`` (``doc_id``, ``text``), ``labels.parquet`` (``doc_id``, plus ``quality``
and ``toxic`` as 0 or 1, for a subset of the documents) and ``benchmark.parquet`` (``item_id``, ``text``). When an
operator produces texts or ids, the query returns their digest so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from reelwright.llm import spans
from reelwright.llm.decontamination import mark_contamination
from reelwright.llm.line_dedup import drop_shared_lines
from reelwright.llm.packing import assign_pieces, with_offsets
from reelwright.llm.personal_data import find_personal_data
from reelwright.llm.personal_data_kinds import BASE_ENTITY_TYPES
from reelwright.llm.quality import evaluate_quality, learn_quality_rules
from reelwright.llm.simhash import group_near_duplicates
from reelwright.llm.substring_dedup import remove_repeated_substrings
from reelwright.llm.token_files import read_token_files, write_token_files
from reelwright.llm.tokenizing import Vocabulary
from reelwright.llm.toxicity import score_toxicity, train_toxicity_model
from reelwright.sources.scratch import new_folder
from reelwright.sources.tables import read_table


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% marked ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Simple-8b token files, read them back and return each document's offset and checksum."""
    output_dir = new_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        Vocabulary.from_file(end_id=0),
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in 10-grams shared with benchmark items, and a digest of the item ids."""
    marked = mark_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a digest of the remaining text."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        spans.total_span_length(col("removed")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its connected component at Hamming distance <= 2."""
    grouped = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return grouped.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base rules and the rules learned from the labels."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = evaluate_quality(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of lines found in an earlier document, and a digest of the deduplicated text."""
    deduplicated = drop_shared_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = assign_pieces(
        read_table(spark, data_dir, "documents"),
        Vocabulary.from_file(end_id=1),
        window=2048,
    )
    piece_offsets = with_offsets(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return piece_offsets.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, a digest of those spans, and all spans as ``kind:start:end``."""
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(column: Column) -> Column:
        return array_join(
            transform(
                column, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_base_spans(entity.name).alias(f"n_{entity.name}")
            for entity in BASE_ENTITY_TYPES
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
