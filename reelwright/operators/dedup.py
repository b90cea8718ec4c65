"""Deduplication and top-N operators that reduce each group map-side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key, breaking ties on the other columns. Nulls sort lowest.

    The result is independent of row order and partitioning. Using an aggregate rather than a window means each task
    shuffles one row per key, so a key with billions of duplicates causes no skew.
    """
    sort_columns = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    max_df = df.groupBy(*keys).agg(F.max(struct(*sort_columns)).alias("_greatest"))
    return max_df.select(*keys, "_greatest.*").select(*df.columns)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in the column named by ``place``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the limit in each task
    before the shuffle, so a large group is never shuffled in full to one partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(place, row_number).filter(col(place) <= limit)
