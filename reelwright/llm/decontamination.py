"""Detect evaluation benchmark passages that have leaked into training documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from reelwright.functions.planning import let
from reelwright.llm import spans
from reelwright.llm.documents import (
    KEY,
    annotate_documents,
    text_or_empty,
    exclude_by_keys,
)
from reelwright.llm.phrase_index import PhraseIndex, extract_words
from reelwright.operators.joins import attach
from reelwright.sources.scratch import (
    Stored,
    freeing_shuffles,
    materialize,
    new_folder,
    short_lived,
    store,
)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    slop: int = 0,
    index: PhraseIndex | None = None
) -> DataFrame:
    """Look up every window of the ``benchmark`` items (``item_id``, ``text``) in a positional index of the documents.

    A window is ``window_words`` consecutive words of an item, or the entire item if shorter. A match may contain up to
    ``slop`` inserted words. Adds ``n_words``, ``hits`` (the merged word spans covered by matches), ``n_hit``,
    ``item_ids`` (as sorted strings) and ``contaminated``. Pass a prebuilt ``index`` of the same documents to reuse it
    across benchmarks.

    Null text has no words, and an item without words matches nothing. Items that share an id count once, and a null
    item id is reported as an empty string. Each document row is evaluated on its own text, even if ids are duplicated
    or null. Empty input produces an empty result, and an empty benchmark flags nothing. Other document columns pass
    through unless an output column has the same name. Other benchmark columns are ignored.
    """
    index = index or PhraseIndex.build(docs)
    windows = _build_benchmark_windows(benchmark, window_words)
    matches = attach(
        _find_window_matches(index, windows, slop),
        windows.select("phrase_id", "item_id"),
        ["phrase_id"],
    )
    doc_hits = matches.groupBy(*KEY).agg(
        spans.merged(collect_set(struct("start", "end"))).alias("hits"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )

    def build_columns(annotation: Column) -> dict[str, Column]:
        hits = coalesce(annotation["hits"], array())
        return {
            "n_words": coalesce(annotation["n_words"], lit(0)),
            "hits": hits,
            "n_hit": spans.total_span_length(hits),
            "item_ids": coalesce(annotation["item_ids"], array()),
            "contaminated": size(hits) > 0,
        }

    return annotate_documents(
        docs,
        index.document_lengths().join(doc_hits.hint("merge"), KEY, "left"),
        build_columns,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows that :func:`mark_contamination` would not flag, unchanged. The index is released after use."""
    spark = docs.sparkSession
    folder = new_folder(spark, "leaks")
    with short_lived(spark), freeing_shuffles(spark):
        matches = _find_window_matches(
            PhraseIndex.build(docs),
            _build_benchmark_windows(benchmark, window_words),
            slop,
        )
        contaminated_keys = materialize(matches.select(*KEY).distinct(), folder)
    return exclude_by_keys(docs, contaminated_keys)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> Stored:
    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window_words + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, window_words))

    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    windows = benchmark.select(
        item_id,
        explode(let(extract_words(text_or_empty()), build_ngrams)).alias("words"),
    )
    return store(
        windows.withColumn("phrase_id", unhex(md5(array_join("words", " ")))).distinct()
    )


def _find_window_matches(index: PhraseIndex, windows: Stored, slop: int) -> DataFrame:
    return index.find(windows.rows.select("phrase_id", "words").distinct(), slop)
