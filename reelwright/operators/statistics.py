"""Table-wide statistics.

A *summary* is a single-row DataFrame with one column per measure. It stays lazy and is attached to other rows as a
scalar subquery, so Spark reuses the upstream shuffle instead of recomputing it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, col, expr, inline, lit, struct
from pyspark.sql.types import ArrayType, IntegralType

from reelwright.functions.planning import prevent_inlining


def is_integral(df: DataFrame, column: str) -> bool:
    """Check whether a column has an integral type."""
    return isinstance(df.schema[column].dataType, IntegralType)


def with_summary(df: DataFrame, summary: DataFrame, output_column: str) -> DataFrame:
    """Add a single-row summary to every row, as the struct column ``output_column``."""
    return df.withColumn(
        output_column, prevent_inlining(summary.select(struct("*")).scalar())
    )


def unpivot_summary(summary: DataFrame) -> DataFrame:
    """Unpivot a summary of struct columns into one row per ``measure``."""
    measures = (
        struct(lit(name).alias("measure"), f"{name}.*") for name in summary.columns
    )
    return summary.select(array(*measures).alias("_measures")).select(
        inline("_measures")
    )


def group_by_with_empty_groups(
    df: DataFrame, key: str, values: Sequence
) -> GroupedData:
    """Group by ``key``, ensuring each of ``values`` has a group by adding a row with nulls in all other columns."""
    key_values = lit(list(values)).cast(ArrayType(df.schema[key].dataType))
    return df.unionByName(
        df.sparkSession.tvf.explode(key_values).toDF(key), allowMissingColumns=True
    ).groupBy(key)


def stack_measures(
    df: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per non-null measure, with the ``keep`` columns, ``measure``, ``value`` and ``whole``.

    ``value`` is a double. ``whole`` holds the exact value of an integer measure and 0 otherwise, so together they
    order and distinguish even integers that round to the same double.
    """
    entries = [
        struct(
            lit(name).alias("measure"),
            col(name).cast("double").alias("value"),
            (col(name) if is_integral(df, name) else lit(0))
            .cast("long")
            .alias("whole"),
        )
        for name in measures
    ]
    return df.select(*keep, inline(array(*entries))).filter(col("value").isNotNull())


def _mean_parts(df: DataFrame, column: str) -> tuple[str, str]:
    """Return SQL aggregates for a column's mean cast to the column's type, and for the fraction lost to truncation.

    Integers are summed as decimals, which keeps their mean exact however large the sum.
    """
    data_type = df.schema[column].dataType.simpleString()
    if not is_integral(df, column):
        return f"CAST(avg(`{column}`) AS {data_type})", "0D"
    total = f"sum(CAST(`{column}` AS DECIMAL(28, 0)))"
    non_null_count = f"count(`{column}`)"
    return (
        f"CAST({total} div {non_null_count} AS {data_type})",
        f"(double({total} % {non_null_count}) / {non_null_count})",
    )


def typed_mean(df: DataFrame, column: str) -> Column:
    """Return an aggregate for a column's mean in the column's own type, truncated toward zero for integers."""
    mean, _ = _mean_parts(df, column)
    return expr(mean)


def moments(df: DataFrame, column: str) -> Column:
    """Return an aggregate for a struct of a column's ``mean`` and sample ``stddev``, ignoring nulls."""
    mean, fraction = _mean_parts(df, column)
    return expr(
        f"struct({mean} + {fraction} AS mean, stddev_samp(`{column}`) AS stddev)"
    )


def column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a summary of each column's :func:`moments`, computed in one pass."""
    return df.agg(*(moments(df, name).alias(name) for name in columns))


def mean_filled_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a summary of each column's fill value and its moments after mean imputation.

    Each struct holds ``known_count``, ``filled_count``, ``known_mean``, ``fill_value``, ``mean`` and ``stddev``. The
    imputed values form a second sample with zero variance, and pooling it with the non-null values saves a pass.
    """

    def summarise_column(column: str) -> Column:
        (fill_value, fraction), non_null_count = (
            _mean_parts(df, column),
            f"count(`{column}`)",
        )
        non_null_ratio = f"try_divide({non_null_count}, count(*))"
        sum_of_squares = f"var_pop(`{column}`) * {non_null_count} + {fraction} * {fraction} * {non_null_ratio} * (count(*) - {non_null_count})"
        return expr(f"""struct(
                {non_null_count} AS known_count,
                count(*) - {non_null_count} AS filled_count,
                {fill_value} + {fraction} AS known_mean,
                {fill_value} AS fill_value,
                {fill_value} + {fraction} * {non_null_ratio} AS mean,
                sqrt(try_divide({sum_of_squares}, count(*) - 1)) AS stddev
            )""").alias(column)

    return df.agg(*map(summarise_column, columns))
