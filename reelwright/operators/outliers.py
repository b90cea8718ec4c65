"""Detect outliers by their distance from the mean in standard deviations."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from reelwright.functions.measures import has_multiple_values
from reelwright.operators.joins import attach
from reelwright.operators.statistics import column_moments, moments, with_summary
from reelwright.sources.scratch import materialize, store


def sigma_bounds(stats: Column, sigmas: float | Column) -> tuple[Column, Column]:
    """Return the inclusive lower and upper bounds, given a struct of ``mean`` and ``stddev``."""
    margin = stats["stddev"] * sigmas
    return stats["mean"] - margin, stats["mean"] + margin


def is_outlier(value: Column, stats: Column, sigmas: float | Column) -> Column:
    """Check whether a value is strictly outside the bounds. False for a null value or undefined bounds."""
    return coalesce(~value.between(*sigma_bounds(stats, sigmas)), lit(False))


def any_outlier(
    columns: Sequence[str], summary: Column, sigmas: float | Column
) -> Column:
    """Check whether any of the columns holds an outlier, given a struct with each column's moments."""
    return reduce(
        or_,
        (is_outlier(col(name), summary[name], sigmas) for name in columns),
        lit(False),
    )


def drop_outliers(df: DataFrame, columns: Sequence[str], sigmas: float) -> DataFrame:
    """Drop rows with an outlier in any of the columns. All bounds are computed from the unfiltered input."""
    with_moments = with_summary(df, column_moments(df, columns), "_moments")
    return with_moments.filter(~any_outlier(columns, col("_moments"), sigmas)).drop(
        "_moments"
    )


def iterative_sigma_clip(
    df: DataFrame,
    columns: Sequence[str],
    sigmas: float,
    max_passes: int,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``: the pass in which repeated :func:`drop_outliers` would drop each row, or null if none.

    The input is materialized once. The remaining inliers are tracked as a range per column, so each further pass is
    one filtered scan that yields a single row of statistics.
    """
    df = materialize(df)
    aggregates = []
    for column in columns:
        low, high = sigma_bounds(moments(df, column), sigmas)
        has_outliers = (F.min(column) < low) | (F.max(column) > high)
        aggregates.append(when(has_outliers, array(low, high)).alias(column))

    inliers, ranges, pass_labels = df, {}, [lit(None).cast("int")]
    for pass_no in range(1, max_passes + 1):
        exceeded_bounds = {
            column: bounds
            for column, bounds in inliers.agg(*aggregates).first().asDict().items()
            if bounds
        }
        if not exceeded_bounds:
            break
        for column, (low, high) in exceeded_bounds.items():
            previous_low, previous_high = ranges.get(column, (low, high))
            ranges[column] = max(low, previous_low), min(high, previous_high)
        is_inlier = reduce(
            and_,
            (
                isnull(column) | col(column).between(*bounds)
                for column, bounds in ranges.items()
            ),
        )
        inliers = df.filter(is_inlier)
        pass_labels.append(when(~is_inlier, pass_no))
    return df.withColumn(output_column, coalesce(*pass_labels))


def find_outliers_by_group(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], sigmas: float
) -> DataFrame:
    """Return one row per value that is an outlier within its group, adding ``measure``, ``amount`` and ``z_score``.

    ``df`` is read twice, so materialize it if it is expensive to compute.
    """
    group_moments = struct(
        *(
            when(has_multiple_values(name), moments(df, name)).alias(name)
            for name in columns
        )
    )
    with_moments = attach(
        df, store(df.groupBy(*keys).agg(group_moments.alias("_moments"))), keys
    )
    candidates = [
        struct(
            lit(name).alias("measure"),
            col(name).alias("amount"),
            col(f"_moments.{name}").alias("_spread"),
        )
        for name in columns
    ]
    amount, stats = col("amount"), col("_spread")
    return (
        with_moments.select(*df.columns, inline(array(*candidates)))
        .filter(is_outlier(amount, stats, sigmas))
        .withColumn("z_score", try_divide(amount - stats["mean"], stats["stddev"]))
        .drop("_spread")
    )
