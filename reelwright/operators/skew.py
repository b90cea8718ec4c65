"""Handle data skew by isolating hot keys, which have too many rows for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, xxhash64

from reelwright.sources.scratch import materialize

_PARTS_PER_TASK = 10
_MAX_PARTS = 100_000


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that shuffle evenly by ``key`` and rows with hot keys. Null is treated as a key value.

    A key is hot if its row count exceeds both a tenth of the average shuffle partition and 1/100,000 of all rows, so
    fewer than 100,000 keys are broadcast at any input size. ``df`` should be cheap to rescan.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold = df.count() / min(num_partitions * _PARTS_PER_TASK, _MAX_PARTS)
    key_counts = df.groupBy(key).agg(count("*").alias("_rows"))
    # Joining on the hash is null-safe. Colliding keys simply end up on the same side of the split.
    hot_keys = broadcast(
        materialize(
            key_counts.filter(col("_rows") > threshold).select(
                xxhash64(key).alias("_hot")
            )
        )
    )
    is_hot = xxhash64(key) == col("_hot")
    return df.join(hot_keys, is_hot, "left_anti"), df.join(
        hot_keys, is_hot, "left_semi"
    )
