"""Join a lookup table with unique keys to a fact table whose join keys may be heavily skewed."""

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from reelwright.session import Limit
from reelwright.sources.scratch import Stored, materialize

# A hot key accounts for more than 1 / _HOT_KEY_PARTS of all rows, so this also bounds the number of hot keys.
_HOT_KEY_PARTS = 100_000


class SkewedLookupJoin:
    """The fact side of one or more skew-aware lookup joins. Hot keys are detected lazily and cached.

    To reuse precomputed row counts per join key, pass them as ``sizes``, with the counts in a ``count`` column.
    """

    def __init__(
        self,
        facts_df: DataFrame,
        join_keys: Sequence[str],
        sizes: DataFrame | None = None,
    ) -> None:
        self.facts = facts_df
        self.keys = list(join_keys)
        self.sizes = sizes

    def attach(self, lookup: Stored, how: str = "inner") -> DataFrame:
        """Join ``lookup`` to the fact table with an ``"inner"`` or ``"left"`` join.

        Broadcasts the lookup if its measured size is small enough; otherwise falls back to :meth:`salted`.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"unsupported join type: {how}")
        if lookup.can_broadcast:
            return self.facts.join(broadcast(lookup.rows), self.keys, how)
        return self.salted(lookup.rows, how)

    def salted(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Run a salted sort-merge join for a lookup that grows with the fact table and must not be broadcast.

        Each hot key is salted into buckets in proportion to its row count, and only the lookup rows of hot keys are
        replicated. The salt is a hash of the row, so partitioning is deterministic across task retries.
        """
        hot_keys_df = broadcast(self._hot_keys)
        num_buckets = coalesce("_ways", lit(1))
        # Rows with a null join key never match, so they can go to any partition.
        has_null_key = reduce(or_, map(isnull, self.keys))
        row_hash = xxhash64(*self.facts.columns)
        salt = when(has_null_key, row_hash).otherwise(pmod(row_hash, num_buckets))
        salted_facts_df = self.facts.join(hot_keys_df, self.keys, "left").withColumn(
            "_salt", salt
        )
        salted_lookup_df = lookup_df.join(hot_keys_df, self.keys, "left").withColumn(
            "_salt", explode(sequence(lit(0), num_buckets - 1))
        )
        joined_df = salted_facts_df.drop("_ways").join(
            salted_lookup_df.drop("_ways").hint("merge"), [*self.keys, "_salt"], how
        )
        return joined_df.drop("_salt")

    @cached_property
    def _hot_keys(self) -> DataFrame:
        if self.sizes is None:
            sizes = self.facts.groupBy(*self.keys).agg(count("*").alias("_rows"))
        else:
            sizes = self.sizes.select(*self.keys, col("count").alias("_rows"))
        min_rows_per_bucket = lit(Limit.HOT_KEY_ROWS.of(self.facts.sparkSession))
        rows_per_bucket = sizes.agg(
            greatest(F.sum("_rows") / _HOT_KEY_PARTS, min_rows_per_bucket)
        ).scalar()
        bucket_counts_df = sizes.select(
            *self.keys, ceil(col("_rows") / rows_per_bucket).alias("_ways")
        )
        return materialize(bucket_counts_df.filter(col("_ways") > 1))


def attach(
    facts_df: DataFrame, lookup: Stored, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a single lookup table to ``facts_df``; see :meth:`SkewedLookupJoin.attach`."""
    return SkewedLookupJoin(facts_df, join_keys).attach(lookup, how)
