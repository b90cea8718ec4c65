"""Read CSV extracts whose headers differ from file to file and whose quoted fields span lines.

``spark.read.csv`` is unsuitable for these files. It applies one header to all of them, reads a multi-line file in a
single task, rewrites line breaks inside quotes, and lets an unclosed quote silently consume the rest of a file. The
files are therefore read as text and parsed with Spark's regular expression functions.

The parser operates on *documents*: rows of ``file_name`` and ``csv_text``, each a header followed by complete records.
A small file is one document and needs no shuffle. A large file is split into many, so that it is parsed in parallel.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    explode_outer,
    expr,
    format_string,
    get,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    substring_index,
    transform,
    url_decode,
    when,
)

from reelwright.functions.coercion import MISSING_MARKERS
from reelwright.functions.planning import prevent_inlining
from reelwright.session import Limit, limit_listing_parallelism
from reelwright.sources.large_files import split_into_documents

# A quote is special only at the start of a field, and a doubled quote inside one is an escaped quote. Possessive
# quantifiers keep matching time linear and stack usage constant regardless of field length.
_QUOTED_TEXT = r'(?:[^"]+|"")*+'
_QUOTED = rf'"{_QUOTED_TEXT}"?+'
_RECORD = rf'(?:[^"\r\n]+|(?<![^,\n]){_QUOTED}|"|\r(?!\n))++'
_COMMA_AND_FIELD = rf",((?:{_QUOTED})?+[^,]*)"
_BYTE_ORDER_MARK = "\ufeff"

# Assumed ratio of uncompressed to compressed file size.
_COMPRESSION_RATIO = 10
_COMPRESSED_NAME = r"\.(gz|bz2|deflate|lz4|snappy|zst)\z"


def read_extract(
    spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read and parse the CSV files at ``paths`` (files, folders or glob patterns); see :func:`parse_records`."""
    return parse_records(read_documents(spark, paths), columns)


def parse_records(documents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per record: ``file_name`` and ``columns`` as strings, matched by name to the document's header.

    A column is null if the header lacks it, if the record ends before it, or if it is empty or a missing-value marker.
    The job fails on a record with extra fields, or on an unclosed quote in a record or in the header.
    """
    column_indices = transform(
        lit(list(columns)), lambda name: array_position("header", name).cast("int") - 1
    )
    header_error = raise_error(
        format_string("%s has a header with an unclosed quote", "file_name")
    )
    body = when(
        _has_unclosed_quote(_fields(get("records", 0))), header_error
    ).otherwise(_data_records())
    # Resolve the header in a separate projection. Alongside the explode it would be re-evaluated for every record.
    resolved_df = _split_records(documents).select(
        "file_name",
        size("header").alias("width"),
        column_indices.alias("places"),
        body.alias("body"),
    )
    # A plain explode would make Spark infer a filter on the array's size, and split every document again to evaluate it.
    records_df = (
        resolved_df.withColumn("record", explode_outer("body"))
        .filter(col("record").isNotNull())
        .withColumn("fields", _fields(col("record")))
    )

    error_reason = when(size("fields") > col("width"), "surplus fields").when(
        _has_unclosed_quote(col("fields")), "an unclosed quote"
    )
    record_error = raise_error(
        format_string("%s has a record with %s", "file_name", error_reason)
    )
    validated_df = records_df.withColumn(
        "fields", when(error_reason.isNull(), col("fields")).otherwise(record_error)
    )
    values = transform("places", lambda index: _parse_field(get("fields", index)))
    parsed_df = validated_df.withColumn("values", prevent_inlining(values))
    field_exprs = (f"values[{index}]" for index in range(len(columns)))
    return parsed_df.selectExpr("file_name", *field_exprs).toDF("file_name", *columns)


def header_names(documents: DataFrame) -> DataFrame:
    """Return the distinct non-empty column names across all headers, in a ``name`` column."""
    first_record = regexp_extract(_strip_bom(), _RECORD, 0)
    names_df = documents.select(
        explode_outer(transform(_fields(first_record), _unquote)).alias("name")
    )
    return names_df.filter(col("name") != "").distinct()


def describe_structure(documents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each file's record structure and how its header differs from ``columns``. Never fails on malformed CSV."""
    expected_columns = lit(list(columns))

    def format_names(names: Column) -> Column:
        return array_join(sort_array(names), ",")

    document_stats_df = _split_records(documents).select(
        "file_name",
        size(_data_records()).alias("record_count"),
        size(
            F.filter(
                _data_records(), lambda record: size(_fields(record)) != size("header")
            )
        ).alias("ragged_records"),
        size(F.filter(_data_records(), lambda record: record.contains("\n"))).alias(
            "multiline_records"
        ),
        format_names(array_except(expected_columns, "header")).alias("missing_columns"),
        format_names(array_except("header", expected_columns)).alias("extra_columns"),
    )
    count_columns = ("record_count", "ragged_records", "multiline_records")
    by_file = document_stats_df.groupBy("file_name", "missing_columns", "extra_columns")
    return by_file.agg(*(F.sum(name).alias(name) for name in count_columns)).select(
        *document_stats_df.columns
    )


def read_documents(
    spark: SparkSession, paths: str | Sequence[str], *, with_folder: bool = False
) -> DataFrame:
    """Read the files at ``paths`` as documents; ``with_folder`` formats each ``file_name`` as ``folder/file``.

    Compressed files are detected by their extension, and are treated as ending with a line feed.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    file_name = substring_index("_metadata.file_path", "/", -2 if with_folder else -1)
    # Spark reports the path as a URI. Escape plus signs, which url_decode would otherwise turn into spaces.
    file_name = url_decode(replace(file_name, lit("+"), lit("%2B"))).alias("file_name")
    is_compressed = col("_metadata.file_name").rlike(_COMPRESSED_NAME)
    file_size = col("_metadata.file_size")
    is_small = file_size * when(is_compressed, _COMPRESSION_RATIO).otherwise(
        1
    ) <= Limit.WHOLE_FILE_BYTES.of(spark)

    text = col("value")
    text = when(
        is_compressed & ~text.endswith("\n"), concat(text, lit("\n"))
    ).otherwise(text)
    limit_listing_parallelism(spark)
    files_df = spark.read.text(paths, wholetext=True)
    small_files_df = files_df.filter(is_small).select(file_name, text.alias("csv_text"))
    # The file listing shows whether any file is large. Only then are the paths listed again, to be read line by line.
    if not files_df.filter(~is_small).rdd.getNumPartitions():
        return small_files_df
    large_files_df = spark.read.text(paths, lineSep="\n").filter(~is_small)
    if large_files_df.isEmpty():
        return small_files_df
    lines_df = large_files_df.select(
        col("_metadata.file_path").alias("path"),
        file_name,
        when(~is_compressed, file_size).alias("file_size"),
        col("_metadata.file_block_start").alias("block"),
        col("value").cast("binary").alias("line"),
    )
    return small_files_df.union(split_into_documents(lines_df))


def uri_to_escaped_path(uri: str) -> str:
    """Convert a file URI reported by Spark to a path, escaping glob characters so that it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _strip_bom() -> Column:
    return expr(f"trim(LEADING '{_BYTE_ORDER_MARK}' FROM csv_text)")


def _split_records(documents: DataFrame) -> DataFrame:
    """Split each document into non-empty ``records`` (header line included) and parse its column names as ``header``."""
    records = regexp_extract_all(_strip_bom(), lit(_RECORD), 0)
    header = coalesce(transform(_fields(get("records", 0)), _unquote), array())
    return documents.select("file_name", records.alias("records")).withColumn(
        "header", header
    )


def _has_unclosed_quote(fields: Column) -> Column:
    return element_at(fields, -1).rlike(rf'\A"{_QUOTED_TEXT}\z')


def _data_records() -> Column:
    return F.slice("records", 2, size("records"))


def _fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(_COMMA_AND_FIELD), 1)


def _unquote(field: Column) -> Column:
    content = replace(
        regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?', "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), content).otherwise(field)


def _parse_field(field: Column) -> Column:
    null_markers = [*MISSING_MARKERS, *(f'"{marker}"' for marker in MISSING_MARKERS)]
    return when(~field.isin(null_markers), _unquote(field))
