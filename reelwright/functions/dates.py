"""Calendar period expressions. Timestamps are interpreted in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    unix_micros,
    weekday,
)

from reelwright.functions.measures import integer_divide

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def decade_of(year_col: str) -> Column:
    """Round the year down to a multiple of ten."""
    return col(year_col) - pmod(col(year_col), lit(10))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    micros_per_day = lit(MICROS_PER_DAY)
    return date_from_unix_date(
        integer_divide(micros - pmod(micros, micros_per_day), micros_per_day).cast(
            "int"
        )
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts the UTC week of a timestamp."""
    day = utc_date(timestamp)
    return date_sub(day, weekday(day))
