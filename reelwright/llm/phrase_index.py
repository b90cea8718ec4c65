"""A positional inverted index for bulk phrase search over a corpus, using only Spark built-in functions.

The index is a Parquet table with one posting ``(term, document, position)`` per word, where a term is the 64-bit hash
of the ASCII-lowercased word. It is sharded by document and sorted by term within each shard, so building it needs no
shuffle and even the most frequent word's posting list is spread across all shards.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    lead,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reelwright.functions.planning import prevent_inlining
from reelwright.llm.documents import (
    KEY,
    ascii_lower,
    doc_id_from_key,
    key_columns,
    text_or_empty,
)
from reelwright.operators.joins import attach
from reelwright.sources.scratch import materialize, store

_WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"
_POSTING_COLUMNS = [*KEY, "position", "term"]


def extract_words(text: Column) -> Column:
    """Extract the words of a text, defined as runs of ASCII letters, digits and non-ASCII characters."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _hash_term(word: Column) -> Column:
    return xxhash64(ascii_lower(word))


@dataclass(frozen=True)
class PhraseIndex:
    """An inverted index backed by the materialized postings of a corpus."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str | None = None) -> "PhraseIndex":
        """Index every word of the documents, writing to scratch space or to a new ``folder`` that can be reopened."""
        keyed_docs = docs.select(*key_columns(), text_or_empty().alias("text"))
        words = keyed_docs.select(
            *KEY, posexplode(extract_words(col("text"))).alias("position", "word")
        )
        postings = words.select(_hash_term(col("word")).alias("term"), *KEY, "position")
        return cls(materialize(postings.sortWithinPartitions("term"), folder))

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PhraseIndex":
        """Load an existing index from ``folder``."""
        return cls(spark.read.parquet(folder))

    def document_lengths(self) -> DataFrame:
        """Return ``n_words`` per document key, omitting documents with no words."""
        return self.postings.groupBy(*KEY).agg(
            (F.max("position") + 1).cast("long").alias("n_words")
        )

    def find(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, which must have a unique ``phrase_id`` and an array of ``words``.

        An occurrence contains the words in order, with at most ``slop`` intervening words in total. The result has the
        document's id and key, ``phrase_id``, the word positions ``start`` and ``end`` (exclusive) of the shortest
        occurrence from that start, and its number of ``gaps``, which is 0 for an exact match.

        Candidate start positions come from the posting list of each phrase's rarest term. They are intersected with the
        second rarest term's list, so only the few remaining candidates are looked up in the other terms' longer lists.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        terms = transform("words", _hash_term).alias("terms")
        hashed_phrases = store(
            phrases.filter(size("words") > 0).select("phrase_id", terms)
        )
        rarest = store(self._rarest_terms(hashed_phrases.rows))
        seed_postings = (
            self.postings
            if rarest.can_broadcast
            else self._lists(rarest.rows.select("term"))
        )
        seeds = attach(seed_postings, rarest, ["term"]).select(
            *KEY,
            "phrase_id",
            (col("position") - col("offset")).alias("origin"),
            col("second.term").alias("term"),
            col("second.offset").alias("offset"),
        )
        matched_seeds = _intersect_postings(
            seeds, self._lists(rarest.rows.select("second.term")), slop
        )
        candidates = materialize(
            matched_seeds.select(*KEY, "phrase_id", "origin").distinct()
        )

        candidate_terms = attach(candidates, hashed_phrases, ["phrase_id"]).select(
            *KEY,
            "phrase_id",
            "origin",
            size("terms").alias("length"),
            posexplode("terms").alias("offset", "term"),
        )
        postings = self._lists(candidates.select(*KEY), candidate_terms.select("term"))
        return _find_phrase_occurrences(
            _intersect_postings(candidate_terms, postings, slop), slop
        )

    def _rarest_terms(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's rarest ``term`` and its ``offset``, with the next rarest in the ``second`` struct."""
        phrase_terms = phrases.select(
            "phrase_id", posexplode("terms").alias("offset", "term")
        )
        term_counts = store(
            self._lists(phrase_terms.select("term")).groupBy("term").count()
        )
        by_rarity = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        entry = struct("term", "offset")
        ranked = attach(phrase_terms, term_counts, ["term"], "left").withColumns(
            {
                "rank": row_number().over(by_rarity),
                "second": coalesce(lead(entry).over(by_rarity), entry),
            }
        )
        return ranked.filter((col("rank") == 1) & isnotnull("count")).drop(
            "rank", "count"
        )

    def _lists(self, *filter_dfs: DataFrame) -> DataFrame:
        """Prefilter the postings with a semi join on each DataFrame, skipping any that is too large to broadcast."""
        postings = self.postings
        for join_keys in (store(df.distinct()) for df in filter_dfs):
            if join_keys.can_broadcast:
                postings = postings.join(
                    broadcast(join_keys.rows), join_keys.rows.columns, "left_semi"
                )
        return postings


def _intersect_postings(
    candidate_terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Return the candidate terms that occur within ``slop`` of ``origin + offset``, with each matching ``position``."""
    expected = col("origin") + col("offset")
    probes = candidate_terms.withColumn(
        "position", explode(sequence(expected - slop, expected + slop))
    )
    return probes.join(postings.hint("merge"), _POSTING_COLUMNS, "left_semi")


def _find_phrase_occurrences(hits: DataFrame, slop: int) -> DataFrame:
    """Match phrases greedily: from each hit of the first word, take the earliest later hit of each following word."""
    grouped = hits.groupBy(*KEY, "phrase_id", "origin", "length").agg(
        sort_array(collect_list(struct("offset", "position"))).alias("hits")
    )
    starts = grouped.withColumn(
        "first", explode(F.filter("hits", lambda hit: hit["offset"] == 0))
    )

    def extend_match(last_hit: Column, hit: Column) -> Column:
        is_next_word = (hit["offset"] == last_hit["offset"] + 1) & (
            hit["position"] > last_hit["position"]
        )
        return when(is_next_word, hit).otherwise(last_hit)

    extended = starts.withColumn(
        "last", prevent_inlining(aggregate("hits", col("first"), extend_match))
    )
    complete = extended.filter(col("last.offset") == col("length") - 1)
    shortest = complete.groupBy(
        *KEY, "phrase_id", "length", col("first.position").alias("start")
    ).agg((F.min("last.position") + 1).alias("end"))
    gaps = col("end") - col("start") - col("length")
    return shortest.filter(gaps <= slop).select(
        doc_id_from_key(col("doc_key")).alias("doc_id"),
        *KEY,
        "phrase_id",
        "start",
        "end",
        gaps.alias("gaps"),
    )
