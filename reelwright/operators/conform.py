"""Conform DataFrames to a declared schema."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, coalesce, col, lit, when
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from reelwright.functions.coercion import (
    ISO_DATES,
    MISSING_MARKERS,
    parse_as,
    truncate_to_long,
)


class SchemaViolation(ValueError):
    """Raised when a required column is missing or contains nulls."""


def non_string_fields(schema: StructType) -> list[StructField]:
    """Return the non-string fields, which must be parsed from raw strings."""
    return [field for field in schema if not isinstance(field.dataType, StringType)]


def nullify_missing(raw_df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace empty strings and missing-value markers with null."""
    # DataFrame.replace would generate a branch per marker and column, exceeding the JVM's code size limit.
    markers = lit(list(MISSING_MARKERS))
    return raw_df.withColumns(
        {name: when(~array_contains(markers, col(name)), col(name)) for name in columns}
    )


def coerce(
    raw_df: DataFrame,
    schema: StructType,
    defaults: Mapping[str, Any],
    date_layouts: Sequence[str] = ISO_DATES,
) -> DataFrame:
    """Parse the raw string columns named in ``schema`` into their declared types without dropping rows.

    Missing or unparseable values fall back to the column's entry in ``defaults``, or null if it has none. Columns
    outside the schema pass through unchanged.
    """
    string_columns = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    return parse_typed_columns(
        nullify_missing(raw_df, string_columns), schema, defaults, date_layouts
    )


def parse_typed_columns(
    raw_df: DataFrame,
    schema: StructType,
    defaults: Mapping[str, Any],
    date_layouts: Sequence[str] = ISO_DATES,
) -> DataFrame:
    """Parse columns like :func:`coerce`, but leave those declared as strings unchanged."""
    parsed_columns = {}
    for field in non_string_fields(schema):
        value = parse_as(col(field.name), field.dataType, date_layouts)
        parsed_columns[field.name] = (
            coalesce(value, lit(defaults[field.name]))
            if field.name in defaults
            else value
        )
    return raw_df.withColumns(parsed_columns)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align a typed DataFrame with ``schema`` by column name.

    Undeclared columns are dropped, missing nullable columns are added as null, and values that cannot be cast to the
    declared type become null. Use :func:`require_non_null` to also enforce NOT NULL constraints.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    cast_columns = {}
    for field in schema:
        if field.name not in source_types:
            if not field.nullable:
                raise SchemaViolation(f"the required column {field.name} is absent")
            cast_columns[field.name] = lit(None).cast(field.dataType)
        elif (source_types[field.name], field.dataType) == (DoubleType(), LongType()):
            cast_columns[field.name] = truncate_to_long(col(field.name))
        elif source_types[field.name] != field.dataType:
            cast_columns[field.name] = col(field.name).try_cast(field.dataType)
    return df.withColumns(cast_columns).select(*schema.names)


def require_non_null(df: DataFrame, schema: StructType) -> None:
    """Raise :class:`SchemaViolation` if a non-nullable column contains a null.

    File-based tables do not enforce NOT NULL. On Parquet input the check is answered from row group statistics.
    """
    for field in schema:
        if not field.nullable and not df.filter(col(field.name).isNull()).isEmpty():
            raise SchemaViolation(f"the required column {field.name} holds nulls")
