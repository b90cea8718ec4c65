"""Exact substring deduplication: remove all long, repeated byte strings from a corpus using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes starting at any position in a document. Each task splits its documents
into shards and builds a suffix array for each. Equal windows sort together, which reveals duplicates within a shard.

Cross-shard duplicates are found by merging the shards' sorted suffixes. A full merge would shuffle one window per byte
of the corpus, so the merge is partitioned by *anchor* (a minimizer): the smallest hash among a window's n-grams, where
n is a third of the window length. Equal windows share an anchor, so windows with a unique anchor skip the merge.
Consecutive windows usually share an anchor too, and are shuffled as one *run*: their text segment plus their sort
order. Hashes only determine partitioning; window equality is always checked by comparing bytes.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from reelwright.llm import spans
from reelwright.llm.batches import use_small_batches
from reelwright.llm.documents import KEY, annotate_documents, key_columns, text_or_empty
from reelwright.llm.shards import (
    MATCHES_SCHEMA,
    RUN_KEY_COLUMNS,
    SHARD_REPORT_SCHEMA,
    SEGMENTS_SCHEMA,
    ShardProcessor,
    match_runs,
)
from reelwright.llm.suffix_arrays import MAX_SHARD_BYTES
from reelwright.operators.arrow_tasks import map_batches
from reelwright.operators.joins import SkewedLookupJoin, attach
from reelwright.sources.scratch import (
    freeing_shuffles,
    materialize,
    new_folder,
    short_lived,
    store,
)


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 200,
    shard_bytes: int = 1 << 18,
    bucket_windows: int = 1 << 17,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, within and across documents, even if they overlap. Matches never span documents. Adds
    ``n_bytes``, ``removed`` (the merged byte spans that were removed) and ``kept`` (the remaining bytes). ``text`` is
    replaced by the remaining text, with U+FFFD substituted for each partially removed character.

    Each task sorts ``shard_bytes`` at a time; longer texts are split into overlapping shards so no match is missed.
    Anchors with more than ``bucket_windows`` distinct windows are split across tasks. Neither affects the result.

    Null text is treated as empty. Every row counts as an occurrence regardless of id, so duplicate rows match each
    other. Empty input produces empty output. Other columns pass through unless their names collide with an added one.
    """
    if not 0 < 2 * min_bytes <= shard_bytes <= MAX_SHARD_BYTES:
        raise ValueError(
            f"shard_bytes must lie between twice min_bytes and {MAX_SHARD_BYTES}"
        )
    spark = docs.sparkSession
    use_small_batches(spark)
    processor = ShardProcessor(min_bytes, shard_bytes)
    texts = docs.select(*key_columns(), text_or_empty().alias("text"))
    folder = new_folder(spark, "repeats")
    with short_lived(spark), freeing_shuffles(spark):
        reports = _sort_shards(texts, processor, bucket_windows)
        local_spans = reports.filter(isnull("bucket")).select(*KEY, "start", "end")
        cross_shard_spans = _merge_across_shards(
            reports.filter(isnotnull("bucket")), min_bytes
        )
        spans_by_doc = (
            local_spans.union(cross_shard_spans)
            .groupBy(*KEY)
            .agg(collect_set(struct("start", "end")).alias("spans"))
        )
        duplicate_spans = materialize(
            spans_by_doc.select(*KEY, spans.merged(col("spans")).alias("runs")), folder
        )
    return annotate_documents(docs, duplicate_spans, _build_dedup_columns)


def _sort_shards(
    texts: DataFrame, processor: ShardProcessor, bucket_windows: int
) -> DataFrame:
    """Sort each shard's suffixes and return its local duplicate spans and its runs. Only runs have a ``bucket``."""
    folder = new_folder(texts.sparkSession, "shards")
    with short_lived(texts.sparkSession):
        segments = _find_segments_to_merge(texts, processor, bucket_windows)
        reports = map_batches(
            texts.join(segments.hint("merge"), KEY, "left"),
            processor.sort_suffixes,
            SHARD_REPORT_SCHEMA,
        )
        return materialize(
            reports.withColumn("digest", xxhash64("passage", "order")), folder
        )


def _find_segments_to_merge(
    texts: DataFrame, processor: ShardProcessor, bucket_windows: int
) -> DataFrame:
    """Return each document's segments that have a repeated anchor, along with the anchor's bucket count."""
    segments = materialize(map_batches(texts, processor.find_anchors, SEGMENTS_SCHEMA))
    anchor_stats = segments.groupBy("anchor").agg(
        count("*").alias("count"),
        F.sum("windows").alias("total"),
        bool_or("recurs").alias("recurs"),
    )
    # Even a single segment can contain duplicate windows, and the second pass may put a shard boundary between them.
    repeated_anchors = materialize(
        anchor_stats.filter((col("count") > 1) | col("recurs")).drop("recurs")
    )
    # Identical runs are deduplicated before the merge, so only segments with distinct content contribute to skew.
    hot_segments = attach(
        segments,
        store(repeated_anchors.filter(col("total") > bucket_windows).select("anchor")),
        ["anchor"],
    )
    distinct_by_anchor = (
        hot_segments.select("anchor", "content", "windows").distinct().groupBy("anchor")
    )
    skewed_anchors = store(
        distinct_by_anchor.agg(
            ceil(F.sum("windows") / bucket_windows).alias("buckets")
        ).filter("buckets > 1")
    )
    bucket_counts = attach(
        repeated_anchors.select("anchor"), skewed_anchors, ["anchor"], "left"
    ).fillna(1, "buckets")
    candidates = SkewedLookupJoin(segments, ["anchor"], sizes=repeated_anchors).salted(
        bucket_counts
    )
    segment = struct("start", "windows", "anchor", "buckets")
    return materialize(
        candidates.groupBy(*KEY).agg(
            sort_array(collect_set(segment)).alias("stretches")
        )
    )


def _merge_across_shards(runs: DataFrame, min_bytes: int) -> DataFrame:
    """Return the spans of runs that also occur in another shard. Identical runs are deduplicated before the merge."""
    distinct_runs = runs.groupBy(*RUN_KEY_COLUMNS, "passage", "order").count()
    by_bucket = distinct_runs.repartition("bucket").sortWithinPartitions("bucket")
    matches = materialize(
        map_batches(by_bucket, partial(match_runs, min_bytes), MATCHES_SCHEMA)
    )
    occurrences = SkewedLookupJoin(
        runs.select(*KEY, "start", *RUN_KEY_COLUMNS), RUN_KEY_COLUMNS, sizes=matches
    ).salted(matches)
    first_start = col("start") + col("first")
    last_start = col("start") + col("last")
    return occurrences.select(
        *KEY, first_start.alias("start"), (last_start + min_bytes).alias("end")
    )


def _build_dedup_columns(found: Column) -> dict[str, Column]:
    removed_spans = coalesce(found["runs"], array())
    # Casting between binary and string preserves the bytes, even if they are not valid UTF-8.
    parts = spans.parts_outside_spans(
        text_or_empty().cast("binary"), removed_spans
    ).cast("array<string>")
    return {
        "text": array_join(transform(parts, lambda part: make_valid_utf8(part)), ""),
        "n_bytes": octet_length(text_or_empty()).cast("long"),
        "removed": removed_spans,
        "kept": array_join(parts, "").cast("binary"),
    }
