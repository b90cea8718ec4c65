"""Document join keys, and helpers for joining operator results back to the input rows."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from reelwright.functions.planning import prevent_inlining
from reelwright.sources.scratch import store

KEY = ["doc_key", "text_key"]
_NULL_ID_SENTINEL = 2**63 - 1

ColumnBuilder = Callable[[Column], dict[str, Column]]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, which preserves offsets and is locale-independent."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def key_columns() -> list[Column]:
    """Return the :data:`KEY` columns, which are never null and distinguish different texts that share an id."""
    doc_key = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return [doc_key.alias("doc_key"), xxhash64(text_or_empty()).alias("text_key")]


def doc_id_from_key(doc_key: Column) -> Column:
    """Convert a ``doc_key`` back to its nullable ``doc_id``."""
    return when(doc_key != _NULL_ID_SENTINEL, doc_key)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    docs: DataFrame, expr: Column, build_columns: ColumnBuilder
) -> DataFrame:
    """Add columns derived from an expensive expression, evaluating it once per row."""
    temp_col = unique_column_name(docs, "_value")
    return (
        docs.withColumn(temp_col, prevent_inlining(expr))
        .withColumns(build_columns(col(temp_col)))
        .drop(temp_col)
    )


def annotate_documents(
    docs: DataFrame, annotations: DataFrame, build_columns: ColumnBuilder
) -> DataFrame:
    """Left join ``annotations``, which must have at most one row per key, and add the columns derived from it.

    ``build_columns`` receives the matching row as a struct, or null if there is none. Annotations scale with the corpus
    and are never broadcast. Only the columns of ``docs`` that are used downstream are shuffled.
    """
    temp_col = unique_column_name(docs, "_found")
    keyed, join_keys = _with_key_columns(docs)
    lookup = annotations.select(
        *_alias_key_columns(join_keys), struct("*").alias(temp_col)
    )
    return (
        keyed.join(lookup.hint("merge"), join_keys, "left")
        .withColumns(build_columns(col(temp_col)))
        .drop(temp_col, *join_keys)
    )


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join the documents with ``keys``. No text is shuffled if the keys' measured size allows a broadcast."""
    keyed, join_keys = _with_key_columns(docs)
    excluded_keys = store(keys.select(*_alias_key_columns(join_keys)).distinct())
    lookup = excluded_keys.rows.hint(
        "broadcast" if excluded_keys.can_broadcast else "merge"
    )
    return keyed.join(lookup, join_keys, "left_anti").drop(*join_keys)


def select_one_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one arbitrary matching row for each key in ``keys``."""
    keyed, join_keys = _with_key_columns(docs)
    return (
        keyed.join(keys.select(*_alias_key_columns(join_keys)), join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .drop(*join_keys)
    )


def _with_key_columns(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    join_keys = [unique_column_name(docs, f"_{name}") for name in KEY]
    return docs.withColumns(dict(zip(join_keys, key_columns()))), join_keys


def _alias_key_columns(aliases: list[str]) -> list[Column]:
    return [col(name).alias(alias) for name, alias in zip(KEY, aliases)]
