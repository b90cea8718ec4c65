"""Exact order and rank statistics.

Each statistic runs a range-partitioned window over counts per distinct value, so no single task has to hold an entire
group or all rows of a heavily tied value.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reelwright.functions.measures import (
    correlation,
    integer_divide,
    sum_or_zero,
    widen_to_decimal,
)
from reelwright.operators.joins import SkewedLookupJoin, attach
from reelwright.operators.ordered import running_totals
from reelwright.operators.statistics import (
    group_by_with_empty_groups,
    is_integral,
    stack_measures,
    with_summary,
)
from reelwright.sources.scratch import Stored, materialize, store


def ranked_values(
    rows: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return each group's distinct values with counts of equal (``n``), smaller (``n_before``) and all (``n_total``) rows."""
    counts_df = rows.groupBy(*keys, *value_columns).agg(F.count("*").alias("n"))
    return running_totals(counts_df, keys, value_columns, ["n"])


def _value_at(position: Column, value_column: str) -> Column:
    """Build an aggregate over :func:`ranked_values` that returns the value at a 0-based position in sorted order."""
    return F.max(when(col("n_before") <= position, col(value_column)))


def quantile_of(value_column: str, probability: float) -> Column:
    """Build an aggregate over :func:`ranked_values` that returns a linearly interpolated quantile."""
    position = (col("n_total") - 1) * float(probability)
    low, high = (
        _value_at(round_func(position), value_column).cast("double")
        for round_func in (floor, ceil)
    )
    weight = F.max(position % 1)
    return when(low == high, low).otherwise(low * (1 - weight) + high * weight)


def column_medians(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with each column's exact median in its original type; integers truncate toward zero."""
    midpoint = (col("n_total") - 1) / 2
    low, high = (
        widen_to_decimal(_value_at(round_func(midpoint), "whole"))
        for round_func in (floor, ceil)
    )
    medians_df = (
        ranked_values(stack_measures(rows, columns), ["measure"], ["value", "whole"])
        .groupBy("measure")
        .agg(
            quantile_of("value", 0.5).alias("value"),
            integer_divide(low + high, lit(2)).alias("whole"),
        )
    )

    def get_median(name: str) -> Column:
        median = col("whole" if is_integral(rows, name) else "value")
        return (
            F.max(when(col("measure") == name, median))
            .cast(rows.schema[name].dataType)
            .alias(name)
        )

    return medians_df.agg(*map(get_median, columns))


def with_quantile_band(
    rows: DataFrame, value_column: str, num_bands: int, output_column: str
) -> DataFrame:
    """Add a quantile band from 1 to ``num_bands``, based on the fraction of rows with a strictly smaller value.

    Tied values share a band. Only each band's lower bound is added back to the rows, which avoids a join.
    """
    ranked_df = ranked_values(
        rows.filter(col(value_column).isNotNull()), [], [value_column]
    )
    band = (integer_divide(col("n_before") * num_bands, col("n_total")) + 1).cast("int")
    lower_bounds_df = ranked_df.agg(
        *(
            F.min(when(band == i, col(value_column))).alias(f"band_{i}")
            for i in range(1, num_bands + 1)
        )
    )
    candidate_bands = (
        when(col(value_column) >= col(f"_floors.band_{i}"), i)
        for i in range(num_bands, 0, -1)
    )
    return (
        with_summary(rows, lower_bounds_df, "_floors")
        .withColumn(output_column, coalesce(*candidate_bands))
        .drop("_floors")
    )


def concentration(
    rows: DataFrame, keys: Sequence[str], amount_column: str
) -> DataFrame:
    """Compute concentration metrics for a positive integer amount within each group.

    Returns ``row_count``, ``total``, the ``gini`` coefficient, the ``top_percent_share`` held by the top 1% of rows
    (rounded up), and ``rows_for_half``, the minimum number of rows that account for half of the total.
    """
    counts_df = rows.groupBy(*keys, amount_column).agg(F.count("*").alias("n"))
    value = col(amount_column)
    n = col("n")
    n_before = col("n_before")
    n_total = col("n_total")
    ranked_df = running_totals(
        counts_df.withColumn("held", widen_to_decimal(value) * n),
        keys,
        [amount_column],
        ["n", "held"],
    )

    n_after = n_total - n_before - n
    n_top_percent = least(
        n, greatest(integer_divide(n_total + 99, lit(100)) - n_after, lit(0))
    )
    doubled_shortfall = (col("held_before") + col("held")) * 2 - col("held_total")
    n_for_half = least(
        n, integer_divide(doubled_shortfall - 1, widen_to_decimal(value) * 2) + 1
    )
    total = F.sum("held").cast("double")
    return ranked_df.groupBy(*keys).agg(
        F.sum(n).alias("row_count"),
        F.sum("held").cast("long").alias("total"),
        (
            F.sum(col("held") * (n_before - n_after)).cast("double") / total / F.sum(n)
        ).alias("gini"),
        (F.sum(widen_to_decimal(value) * n_top_percent).cast("double") / total).alias(
            "top_percent_share"
        ),
        F.sum(when(doubled_shortfall > 0, n_for_half)).alias("rows_for_half"),
    )


def distribution_shift(
    old_df: DataFrame, new_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return each measure's old and new non-null count and mean, and the two-sample Kolmogorov-Smirnov distance."""
    combined_df = old_df.select(*measures, lit(False).alias("is_new")).union(
        new_df.select(*measures, lit(True))
    )
    counts_df = (
        stack_measures(combined_df, measures, keep=["is_new"])
        .groupBy("measure", "value", "whole")
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
    )

    def compute_mean(side: str) -> Column:
        return try_divide(
            F.sum(when(col(side) > 0, col("value") * col(side))), F.sum(side)
        )

    def compute_ecdf(side: str) -> Column:
        return try_divide(col(f"{side}_before") + col(side), col(f"{side}_total"))

    ranked_df = running_totals(
        counts_df, ["measure"], ["value", "whole"], ["old", "new"]
    )
    return group_by_with_empty_groups(ranked_df, "measure", measures).agg(
        sum_or_zero("old").alias("old_count"),
        sum_or_zero("new").alias("new_count"),
        compute_mean("old").alias("old_mean"),
        compute_mean("new").alias("new_mean"),
        F.max(F.abs(compute_ecdf("old") - compute_ecdf("new"))).alias("ks_distance"),
    )


def _mean_ranks(rows: DataFrame, measures: Sequence[str]) -> Stored:
    """Return each measure's distinct values with their ``count`` and pairwise-complete mean ``ranks`` per measure.

    The stored metrics hold each measure's distinct value count.
    """
    flagged_df = rows.withColumn(
        "has", struct(*(col(name).isNotNull().alias(name) for name in measures))
    )
    stacked_df = stack_measures(flagged_df, measures, keep=["has"])
    counts_df = stacked_df.groupBy("measure", "value", "whole").agg(
        *(count_if(f"has.{name}").alias(name) for name in measures)
    )
    mean_ranks = (
        (col(f"{name}_before") + (col(name) + 1) / 2).alias(name) for name in measures
    )
    count = coalesce(*(when(col("measure") == name, col(name)) for name in measures))
    ranks_df = running_totals(
        counts_df, ["measure"], ["value", "whole"], measures
    ).select(
        "measure",
        "value",
        "whole",
        count.alias("count"),
        struct(*mean_ranks).alias("ranks"),
    )
    return store(
        ranks_df, **{name: count_if(col("measure") == name) for name in measures}
    )


def _with_mean_ranks(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add ``<measure>_ranks``, holding for each other measure the value's rank among rows where both are non-null.

    Ranks are joined one measure at a time to avoid unpivoting the rows. High-cardinality measures go first, while rows
    are narrow, and each needs a shuffle until all remaining ranks together fit within the broadcast limits.
    """
    ranks = _mean_ranks(rows, measures)
    bytes_per_row = ranks.size_in_bytes / max(ranks.row_count, 1)
    remaining_rows = ranks.row_count
    for name in sorted(measures, key=ranks.metrics.get, reverse=True):
        value_column, data_type = (
            ("whole", "long") if is_integral(rows, name) else ("value", "double")
        )
        measure_ranks_df = ranks.rows.filter(col("measure") == name).withColumnRenamed(
            value_column, name
        )
        lookup_df = measure_ranks_df.select(
            name, col("ranks").dropFields(name).alias(f"{name}_ranks")
        )
        sized_lookup = replace(
            ranks,
            rows=lookup_df,
            row_count=remaining_rows,
            size_in_bytes=round(remaining_rows * bytes_per_row),
        )
        rows = rows.withColumn(name, col(name).cast(data_type))
        if sized_lookup.can_broadcast:
            # Spark's compact broadcast hash table needs an integer key. xxhash64 is collision-free on one 64-bit value.
            join_key = when(col(name).isNotNull(), xxhash64(name)).alias("_key")
            rows = attach(
                rows.select("*", join_key),
                sized_lookup.select(join_key, f"{name}_ranks"),
                ["_key"],
                "left",
            ).drop("_key")
        else:
            rows = SkewedLookupJoin(rows, [name], sizes=measure_ranks_df).salted(
                lookup_df, "left"
            )
        remaining_rows -= ranks.metrics[name]
    return rows


def pairwise_correlations(
    rows: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of measures, over rows where both are non-null.

    ``key`` must be unique. Ranks are exact, and tied values share their mean rank.
    """
    ranked_df = _with_mean_ranks(materialize(rows.select(key, *measures)), measures)
    placeholder_df = rows.sparkSession.range(1).select()
    observations = []
    for a, b in combinations(measures, 2):
        point = struct(
            col(a).cast("double").alias("x"),
            col(b).cast("double").alias("y"),
            col(f"{a}_ranks.{b}").alias("x_rank"),
            col(f"{b}_ranks.{a}").alias("y_rank"),
        )
        complete_point = when(col(a).isNotNull() & col(b).isNotNull(), point)
        observations.append(
            struct(
                lit(a).alias("measure_a"),
                lit(b).alias("measure_b"),
                complete_point.alias("point"),
            )
        )
    return (
        ranked_df.unionByName(placeholder_df, allowMissingColumns=True)
        .select(inline(array(*observations)))
        .groupBy("measure_a", "measure_b")
        .agg(
            F.count("point").alias("row_count"),
            correlation("point.x", "point.y").alias("pearson"),
            correlation("point.x_rank", "point.y_rank").alias("spearman"),
        )
    )
