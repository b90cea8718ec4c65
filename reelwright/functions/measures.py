"""Overflow-safe arithmetic and aggregate expressions that do not raise on degenerate input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    when,
)


def reported(col_name: str) -> Column:
    """Return the column with 0, the sentinel for "unknown", replaced by null."""
    return when(col(col_name) != 0, col(col_name))


def has_budget_and_revenue() -> Column:
    """Return whether a movie has a positive budget and non-zero revenue, so that its ROI needs no imputation."""
    return (col("budget") > 0) & (col("revenue") != 0)


def return_on_investment(
    revenue_col: str = "revenue", budget_col: str = "budget"
) -> Column:
    """Return profit as a fraction of the budget, or null if the budget is 0."""
    return try_divide(
        col(revenue_col).cast("double") - col(budget_col), col(budget_col)
    )


def null_outside_range(value: Column, bounds: tuple[float, float]) -> Column:
    """Return the value if it is within the inclusive bounds, otherwise null."""
    return when(value.between(*bounds), value)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", dividend, divisor)


def widen_to_decimal(value: Column) -> Column:
    """Cast a 64-bit integer to a decimal so that its sum has 38 digits of precision."""
    return value.cast("decimal(28,0)")


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of a group, or 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group has multiple distinct values. Avoids variance, which rounding error can push above 0."""
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation over rows that have both values, or null unless both columns vary."""
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), coefficient)
