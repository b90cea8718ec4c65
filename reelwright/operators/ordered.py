"""Window functions for groups that are too large for one task.

A standard window shuffles each group to a single task. Here the rows are first range-partitioned by (group, order)
into slices of roughly equal size. Windows run within each slice, and values carried over from a group's other slices
are joined from a table with at most two rows per slice, since only a slice's first and last groups can span slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from reelwright.sources.scratch import materialize

_SLICE = "_slice"


class SlicedWindow:
    """A skew-tolerant equivalent of ``Window.partitionBy(keys).orderBy(order_by)``, for rows unique in those columns.

    Call :meth:`slice` first. The other methods take its result, which may be filtered or given more columns.

    With ``many_groups``, an initial scan of the keys finds the groups at slice boundaries, and only those are
    aggregated for the carry-over. This saves two shuffles of one row per group and does not affect the result.
    """

    def __init__(
        self, keys: Sequence[str], order_by: Sequence[str], many_groups: bool = False
    ) -> None:
        self.keys = list(keys)
        self.order_by = list(order_by)
        self.many_groups = many_groups
        self._in_slice = Window.partitionBy(_SLICE, *keys).orderBy(*order_by)
        self._over_slices = Window.partitionBy("_group").orderBy(_SLICE)

    def slice(self, df: DataFrame) -> DataFrame:
        """Assign rows to slices. Range boundaries are sampled, so the result is materialized to keep them stable."""
        partitioned = df.repartitionByRange(*self.keys, *self.order_by)
        return materialize(partitioned.withColumn(_SLICE, spark_partition_id()))

    def running_totals(self, sliced: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``<column>_before``, the sum over the group's preceding rows, and ``<column>_total``, the group total."""

        def sum_over(window, name: str, frame_end: int) -> Column:
            return coalesce(
                F.sum(name).over(
                    window.rowsBetween(Window.unboundedPreceding, frame_end)
                ),
                lit(0),
            )

        all_slices = self._over_slices.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        carry_fields, totals = [], {}
        for name in columns:
            carry_fields.append(
                sum_over(self._over_slices, name, -1).alias(f"{name}_before")
            )
            carry_fields.append(
                (F.sum(name).over(all_slices) - coalesce(name, lit(0))).alias(
                    f"{name}_total"
                )
            )
            for output_column, frame_end in (
                (f"{name}_before", -1),
                (f"{name}_total", Window.unboundedFollowing),
            ):
                totals[output_column] = sum_over(
                    self._in_slice, name, frame_end
                ) + coalesce(f"_carry.{output_column}", lit(0))
        partials = self._parts(sliced, *(F.sum(name).alias(name) for name in columns))
        carry = when(count("*").over(all_slices) > 1, struct(*carry_fields))
        return (
            self._with_carry(sliced, partials, carry).withColumns(totals).drop("_carry")
        )

    def running_maxima(self, sliced: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``<column>_before``, the maximum over the group's preceding rows, or null if they have no value."""

        def max_over(window, name: str) -> Column:
            return F.max(name).over(window.rowsBetween(Window.unboundedPreceding, -1))

        partials = self._parts(sliced, *(F.max(name).alias(name) for name in columns))
        preceding_maxima = struct(
            *(max_over(self._over_slices, name).alias(name) for name in columns)
        )
        carry = when(row_number().over(self._over_slices) > 1, preceding_maxima)
        maxima = {
            f"{name}_before": greatest(max_over(self._in_slice, name), f"_carry.{name}")
            for name in columns
        }
        return (
            self._with_carry(sliced, partials, carry).withColumns(maxima).drop("_carry")
        )

    def lag(self, sliced: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add the value of ``column`` in the group's previous row, as ``output_column``."""
        return self._neighbour(sliced, column, output_column, F.lag, max_by)

    def lead(self, sliced: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add the value of ``column`` in the group's next row, as ``output_column``."""
        return self._neighbour(sliced, column, output_column, F.lead, min_by)

    def _neighbour(
        self,
        sliced: DataFrame,
        column: str,
        output_column: str,
        offset_fn,
        boundary_agg,
    ) -> DataFrame:
        # Wrap the value in a struct to distinguish a null value from having no adjacent row in this slice.
        wrapped = struct(col(column).alias("value"))
        partials = self._parts(
            sliced, boundary_agg(wrapped, struct(*self.order_by)).alias("_edge")
        )
        with_carry = self._with_carry(
            sliced, partials, offset_fn("_edge").over(self._over_slices)
        )
        neighbour = coalesce(offset_fn(wrapped).over(self._in_slice), "_carry")
        return with_carry.withColumn(output_column, neighbour["value"]).drop("_carry")

    def _parts(self, sliced: DataFrame, *aggregates: Column) -> DataFrame:
        group_key = struct(*self.keys)
        if self.many_groups:
            # A group that spans multiple slices is the first group in at least one of them.
            first_groups = (
                sliced.groupBy(_SLICE)
                .agg(F.min(group_key).alias("_first"))
                .select("_first")
            )
            sliced = sliced.join(
                broadcast(first_groups), group_key == col("_first"), "left_semi"
            )
        return (
            sliced.groupBy(_SLICE, *self.keys)
            .agg(*aggregates)
            .withColumn("_group", group_key)
        )

    def _with_carry(
        self, sliced: DataFrame, partials: DataFrame, carry: Column
    ) -> DataFrame:
        carry_lookup = partials.select(_SLICE, "_group", carry.alias("_carry")).filter(
            col("_carry").isNotNull()
        )
        with_group_key = sliced.withColumn("_group", struct(*self.keys))
        # Safe to broadcast: at most two rows per slice, regardless of the number of groups.
        return with_group_key.join(
            broadcast(carry_lookup), [_SLICE, "_group"], "left"
        ).drop("_group")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    many_groups: bool = False,
) -> DataFrame:
    """Slice rows and add their running totals; see :meth:`SlicedWindow.running_totals`."""
    window = SlicedWindow(keys, order_by, many_groups)
    return window.running_totals(window.slice(df), columns).drop(_SLICE)
