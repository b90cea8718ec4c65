"""Compute connected components by iterative graph contraction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from reelwright.operators.joins import attach
from reelwright.sources.scratch import Stored, materialize, store


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its ``component``, identified by one of its member nodes.

    Each iteration assigns every node to the minimum-rank node among itself and its neighbours. Ranks are rehashed in
    each iteration, so the graph shrinks by a constant factor regardless of topology: a chain of n nodes takes about
    log n iterations, and the total cost is a few passes over the edges. Fully contracted components drop out.
    """
    links = store(edges_df.filter(col("a") != col("b")).select("a", "b"))
    levels: list[Stored] = []
    while links.row_count or not levels:
        levels.append(store(_choose_representatives(links.rows, step=len(levels))))
        links = store(_contract(links.rows, levels[-1]))

    labels = levels.pop()
    while levels:
        parent_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        joined_df = attach(levels.pop().rows, parent_labels, ["component"], "left")
        labels = store(
            joined_df.select("node", coalesce("final", "component").alias("component"))
        )
    return labels.rows


def _choose_representatives(links: DataFrame, step: int) -> DataFrame:
    def rank_node(node: str) -> Column:
        # The first iteration ranks by node ID, which immediately collapses stars centred on their smallest node.
        return struct(
            (xxhash64(lit(step), node) if step else lit(0)).alias("draw"),
            col(node).alias("node"),
        )

    endpoints_df = links.select(
        explode(array("a", "b")).alias("node"),
        least(rank_node("a"), rank_node("b")).alias("first"),
    )
    return endpoints_df.groupBy("node").agg(F.min("first")["node"].alias("component"))


def _contract(links: DataFrame, leaders: Stored) -> DataFrame:
    for endpoint in ("a", "b"):
        lookup = leaders.select(
            col("node").alias(endpoint), col("component").alias(f"new_{endpoint}")
        )
        links = attach(links, lookup, [endpoint])
    cross_edges_df = links.filter(col("new_a") != col("new_b"))
    return cross_edges_df.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    ).distinct()


def group_by_shared_keys(
    rows: DataFrame, id_column: str, keys: Sequence[Column]
) -> DataFrame:
    """Group rows that are transitively connected by matching keys.

    ``id_column`` must be unique. Each of ``keys`` is a string expression matched only against the same key in other
    rows, and nulls never match. Every row gets a ``group_id`` (the smallest ID in its group) and a ``group_size``.
    Rows are linked to the smallest ID sharing their key rather than pairwise, so a key in n rows produces n edges.
    """
    keyed_df = materialize(
        rows.select(col(id_column).alias("node"), array(*keys).alias("keys"))
    )
    node_keys_df = keyed_df.select(
        col("node").alias("a"), posexplode("keys").alias("kind", "key")
    ).dropna()
    shared_keys_df = (
        node_keys_df.groupBy("kind", "key")
        .agg(F.min("a").alias("b"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    labels_df = connected_components(
        attach(node_keys_df, store(shared_keys_df), ["kind", "key"])
    )
    groups = store(
        labels_df.groupBy("component").agg(
            F.min("node").alias("group_id"), count("*").alias("group_size")
        )
    )
    return keyed_df.join(
        attach(labels_df, groups, ["component"]), "node", "left"
    ).select(
        col("node").alias(id_column),
        coalesce("group_id", "node").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
