"""Parse raw strings into typed values. All parsers return null for invalid text instead of raising."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    greatest,
    least,
    lit,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DateType, DoubleType, LongType

# Strings that represent a missing value in an extract. Matching is exact, including case and whitespace.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

ISO_DATES = ("yyyy-MM-dd",)
_DATE_FIELD_PATTERNS = {
    "yyyy": r"\d{4}",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "HH": r"[01]\d|2[0-3]",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
}
# Valid date range: the full days representable by a 64-bit nanosecond timestamp.
EARLIEST_DATE = date(1677, 9, 22)
LATEST_DATE = date(2262, 4, 11)

_NUMBER_PATTERN = (
    r"\A(?: *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *|[+-]?(?i:inf|infinity))\z"
)
_FIXED_POINT_PATTERN = r"\A *[+-]?\d+(?:\.\d*)? *\z"


def is_missing(text: Column) -> Column:
    """Return whether the text is null, empty or a missing-value marker."""
    return text.isNull() | text.isin(*MISSING_MARKERS)


def read_double(text: Column) -> Column:
    """Parse an ASCII decimal (sign, fraction, exponent and space padding optional) or unpadded ``[+-]inf[inity]``."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def read_long(text: Column) -> Column:
    """Parse a number as a long, truncating toward zero. Return null on 64-bit overflow.

    The integer part is cast directly, because a double would lose precision above 2^53.
    """
    integer_part = substring_index(text, ".", 1).try_cast("long")
    return when(text.rlike(_FIXED_POINT_PATTERN), integer_part).otherwise(
        truncate_to_long(read_double(text))
    )


def truncate_to_long(number: Column) -> Column:
    """Truncate a floating-point number to a long. Return null for NaN or on 64-bit overflow."""
    return when((number >= -(2.0**63)) & (number < 2.0**63), number.try_cast("long"))


def has_fraction(text: Column) -> Column:
    """Return whether :func:`read_long` would drop a fraction: true for ``12.7``, false for ``12.0`` and ``2.5E2``."""
    return when(text.rlike(_FIXED_POINT_PATTERN), text.rlike(r"\.0*[1-9]")).otherwise(
        read_double(text) % 1 != 0
    )


def read_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` case-insensitively. Surrounding whitespace is not allowed."""
    return when(text.rlike(r"(?i)\Afalse\z"), False).when(
        text.rlike(r"(?i)\Atrue\z"), True
    )


def read_date(
    text: Column,
    date_layouts: Sequence[str] = ISO_DATES,
    earliest: date = EARLIEST_DATE,
    latest: date = LATEST_DATE,
) -> Column:
    """Parse a valid date from ``earliest`` to ``latest`` that exactly matches a format in ``date_layouts``.

    A format requires ``yyyy`` and may include ``MM``, ``dd``, ``HH``, ``mm`` and ``ss``, with one digit per letter.
    Non-letters, ``T`` and ``Z`` are literals. Month and day default to 1, and the time is discarded regardless of time
    zone. Text that parses to different dates under two formats yields null, so format order does not matter.
    """
    candidates = [
        _parse_date_with_format(text, date_format) for date_format in date_layouts
    ]
    parsed = (
        candidates[0]
        if len(candidates) == 1
        else when(least(*candidates) == greatest(*candidates), least(*candidates))
    )
    return when(parsed.between(earliest.isoformat(), latest.isoformat()), parsed)


def _parse_date_with_format(text: Column, date_format: str) -> Column:
    parts = re.split(f"({'|'.join(_DATE_FIELD_PATTERNS)})", date_format)
    fields = parts[1::2]
    if (
        "yyyy" not in fields
        or len(set(fields)) < len(fields)
        or re.search("(?![TZ])[A-Za-z]", "".join(parts[::2]))
    ):
        raise ValueError(f"not a date layout: {date_format}")
    pattern = "".join(
        f"(?:{_DATE_FIELD_PATTERNS[part]})" if part in fields else re.escape(part)
        for part in parts
    )
    date_parts = (
        (
            substring(text, date_format.index(name) + 1, len(name))
            if name in fields
            else lit("01")
        )
        for name in ("yyyy", "MM", "dd")
    )
    # A cast is faster than a formatter and does not depend on the session time zone.
    iso_text = text if date_format in ISO_DATES else concat_ws("-", *date_parts)
    return when(text.rlike(rf"\A{pattern}\z"), iso_text.try_cast("date"))


def parse_as(
    text: Column, data_type: DataType, date_layouts: Sequence[str] = ISO_DATES
) -> Column:
    """Parse text using the parser for ``data_type``."""
    match data_type:
        case LongType():
            return read_long(text)
        case DoubleType():
            return read_double(text)
        case BooleanType():
            return read_boolean(text)
        case DateType():
            return read_date(text, date_layouts)
    raise TypeError(f"no reader for {data_type.simpleString()}")
