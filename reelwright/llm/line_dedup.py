"""Deduplicate lines across documents to remove boilerplate such as menus, footers and licence notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from reelwright.functions.planning import prevent_inlining, let
from reelwright.llm.documents import (
    KEY,
    annotate_documents,
    ascii_lower,
    key_columns,
    text_or_empty,
)
from reelwright.operators.joins import SkewedLookupJoin
from reelwright.sources.scratch import materialize

_WHITE_SPACE = " \t\n\v\f\r"
# Use two 64-bit hashes, as one alone would collide among the hundreds of billions of lines in a large corpus.
_LINE_HASH_COLUMNS = ["high", "low"]


def drop_shared_lines(
    docs: DataFrame,
    *,
    min_documents: int = 2,
    min_chars: int = 10,
    keep_first: bool = True
) -> DataFrame:
    """Remove shared lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    Lines are split on ``\\n`` and normalized for comparison by trimming whitespace and lowercasing ASCII letters. A
    normalized line is shared if it has at least ``min_chars`` code points and occurs under at least ``min_documents``
    distinct ids. With ``keep_first``, the smallest of those ids keeps all its occurrences. Line order is preserved.

    Null or empty text counts as one empty line, and a text with all lines removed becomes empty. Rows that share an id
    count as one document whether or not they are duplicates, as do all rows with a null id. Empty input produces an
    empty result. Other columns pass through unless an output column has the same name.
    """
    lines = materialize(_hash_lines(docs, min_chars))
    counts_per_doc = lines.groupBy(*_LINE_HASH_COLUMNS, "doc_key").count()
    line_stats = counts_per_doc.groupBy(*_LINE_HASH_COLUMNS).agg(
        count("*").alias("documents"),
        F.min("doc_key").alias("first"),
        F.sum("count").alias("count"),
    )
    shared = materialize(line_stats.filter(col("documents") >= min_documents))
    duplicates = SkewedLookupJoin(lines, _LINE_HASH_COLUMNS, sizes=shared).salted(
        shared.select(*_LINE_HASH_COLUMNS, "first")
    )
    if keep_first:
        duplicates = duplicates.filter(col("doc_key") != col("first"))
    return annotate_documents(
        docs,
        duplicates.groupBy(*KEY).agg(collect_set("position").alias("positions")),
        _build_dedup_columns,
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    keyed = docs.select(*key_columns(), split(text_or_empty(), "\n").alias("lines"))
    lines = keyed.select(*KEY, posexplode("lines").alias("position", "line"))
    lines = lines.withColumn(
        "line", prevent_inlining(ascii_lower(btrim("line", lit(_WHITE_SPACE))))
    )
    return lines.filter(length("line") >= min_chars).select(
        *KEY,
        "position",
        xxhash64("line").alias("high"),
        xxhash64(lit(1), "line").alias("low")
    )


def _build_dedup_columns(found: Column) -> dict[str, Column]:
    dropped_positions = coalesce(found["positions"], array())
    all_lines = split(text_or_empty(), "\n")

    def concat_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(
            sequence(lit(0), size(lines) - 1), dropped_positions
        )
        return array_join(
            transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return {
        "text": when(
            size(dropped_positions) > 0, let(all_lines, concat_remaining_lines)
        ).otherwise(text_or_empty()),
        "n_lines": size(all_lines).cast("long"),
        "n_dropped": size(dropped_positions).cast("long"),
    }
