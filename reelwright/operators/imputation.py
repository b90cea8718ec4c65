"""Fill in unknown values. Columns keep their types, and a column with nothing known stays null."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    struct,
    when,
)

from reelwright.functions.measures import integer_divide, reported, widen_to_decimal
from reelwright.operators.distributions import column_medians
from reelwright.operators.joins import attach
from reelwright.operators.statistics import typed_mean, with_summary
from reelwright.sources.scratch import materialize, store

# An approximate median is off by at most one part in this many of the values, counted by rank.
_MEDIAN_ACCURACY = 10_000


def zero_to_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mark zeros as unknown. Negative values stay."""
    return rows.withColumns({name: reported(name) for name in columns})


def column_means(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A one-row summary of each column's mean in the column's own type; integers truncate toward zero."""
    return rows.agg(*(typed_mean(rows, name).alias(name) for name in columns))


def column_approx_medians(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A one-row summary of a value near each column's median, from mergeable sketches instead of a sort."""
    return rows.agg(
        *(
            percentile_approx(name, 0.5, _MEDIAN_ACCURACY).alias(name)
            for name in columns
        )
    )


FILL_STRATEGIES = {
    "mean": column_means,
    "median": column_medians,
    "approx_median": column_approx_medians,
}


def impute(
    rows: DataFrame, columns: Sequence[str], strategy: str = "mean"
) -> DataFrame:
    """Replace each column's nulls by one table-wide value, chosen by one of :data:`FILL_STRATEGIES`."""
    if strategy not in FILL_STRATEGIES:
        raise ValueError(
            f"unknown fill strategy {strategy!r}; choose from {sorted(FILL_STRATEGIES)}"
        )
    if strategy == "median":
        # Exact medians are worked out in jobs of their own, which would otherwise compute the rows a second time.
        rows = materialize(rows)
    offered = with_summary(rows, FILL_STRATEGIES[strategy](rows, columns), "_fill")
    return offered.withColumns(
        {name: coalesce(name, f"_fill.{name}") for name in columns}
    ).drop("_fill")


def impute_from_peers(
    rows: DataFrame, columns: Sequence[str], levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace nulls in integer columns by the truncated mean of the narrowest peer group that has a value.

    ``levels`` names the peer groups and their keys from narrow to wide, each a subset of the first. After them comes
    the whole table, called ``"all"``, which alone serves a row that has a null key. The new ``<column>_source`` names
    the level that was used, or is ``"reported"``.
    """
    rows = materialize(rows)
    finest = list(next(iter(levels.values())))
    groups = rows.groupBy(*finest).agg(
        *(
            struct(
                F.sum(widen_to_decimal(col(name))).alias("sum"), count(name).alias("n")
            ).alias(name)
            for name in columns
        )
    )

    def offer(value: Column, source: str) -> Column:
        return when(
            value.isNotNull(), struct(value.alias("value"), lit(source).alias("source"))
        )

    def peer_offer(name: str) -> Column:
        windows = {level: Window.partitionBy(*keys) for level, keys in levels.items()}
        return coalesce(
            *(
                offer(
                    integer_divide(
                        F.sum(f"{name}.sum").over(peers), F.sum(f"{name}.n").over(peers)
                    ),
                    level,
                )
                for level, peers in windows.items()
            )
        ).alias(name)

    offers = groups.dropna(subset=finest).select(
        *finest, struct(*map(peer_offer, columns)).alias("_peers")
    )
    offered = with_summary(
        attach(rows, store(offers), finest, "left"), column_means(rows, columns), "_all"
    )
    filled = {}
    for name in columns:
        best = coalesce(
            offer(col(name), "reported"),
            f"_peers.{name}",
            offer(col(f"_all.{name}"), "all"),
        )
        filled |= {name: best["value"], f"{name}_source": best["source"]}
    return offered.withColumns(filled).drop("_peers", "_all")
