"""Graph traversal and connected components using a logarithmic number of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from slotledger.operators.frames import materialize, materialize_with_cleanup, union_all
from slotledger.operators.joins import lookup


def find_terminal_nodes(links: DataFrame) -> DataFrame:
    """Follow ``node`` -> ``next`` links (at most one per node) to the terminal node, at any depth.

    Returns one row per node. ``is_endless`` is true if the path reaches a cycle. Otherwise,
    ``last`` is the first id with no outgoing link and ``hops`` is the path length. For a path that
    reaches a cycle, ``least`` is its minimum id, which identifies the cycle for nodes within it.

    Uses pointer jumping: each iteration extends every active path by the path starting at its
    current position, doubling the distance covered. Only active paths are rewritten. ``links`` is
    read more than once, so materialize it first if it is expensive to compute.
    """
    return materialize_with_cleanup(links.sparkSession, lambda: _traverse_links(links))


def _traverse_links(links: DataFrame) -> DataFrame:
    # is_endless stays null until the path is resolved.
    is_active = col("is_endless").isNull()
    active_paths = links.select(
        "node",
        col("next").alias("position"),
        lit(1).cast("bigint").alias("hops"),
        col("node").alias("least"),
        lit(None).cast("boolean").alias("is_endless"),
    )
    resolved: list[DataFrame] = []
    while not resolved or not active_paths.isEmpty():
        extended = materialize(
            _jump_pointers(active_paths, union_all([active_paths, *resolved]))
        )
        resolved.append(extended.filter(~is_active))
        active_paths = extended.filter(is_active)
    return union_all(resolved).select(
        "node",
        "is_endless",
        when(~col("is_endless"), col("position")).alias("last"),
        when(~col("is_endless"), col("hops")).alias("hops"),
        when(col("is_endless"), col("least")).alias("least"),
    )


def _jump_pointers(active_paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    next_segments = all_paths.select(
        col("node").alias("position"),
        struct("position", "hops", "least", "is_endless").alias("onward"),
    )
    # If both segments have the same minimum id, that node was visited twice, indicating a cycle.
    has_cycle = (
        when(col("onward").isNull(), False)
        .when(col("onward.least") == col("least"), True)
        .otherwise(col("onward.is_endless"))
    )
    return lookup(active_paths, next_segments, ["position"], spread_by=["node"]).select(
        "node",
        coalesce("onward.position", "position").alias("position"),
        (col("hops") + zeroifnull("onward.hops")).alias("hops"),
        least("least", "onward.least").alias("least"),
        has_cycle.alias("is_endless"),
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected graph with edges (``a``, ``b``).

    Returns ``node`` and ``group_id`` (the component's minimum id) for every node that has an edge
    to another node.

    Each node takes its smallest lower-id neighbour as its parent. The resulting trees are
    contracted to their roots, and edges between trees feed the next iteration. Every node merges
    within two iterations, so the iteration count is logarithmic. No adjacency lists are built.
    """
    return materialize_with_cleanup(
        edges.sparkSession, lambda: _contract_components(edges)
    )


def _contract_components(edges: DataFrame) -> DataFrame:
    edges = _canonicalize_edges(edges)
    contractions = []
    while not contractions or not edges.isEmpty():
        parent_links = edges.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("next")
        )
        roots = _traverse_links(materialize(parent_links)).select("node", "last")
        contractions.append(roots)
        edges = _canonicalize_edges(_relabel(edges, ["a", "b"], roots))

    members = contractions.pop()
    for roots in reversed(contractions):
        members = materialize(_relabel(roots, ["last"], members).unionByName(members))
    component_roots = members.select(col("last").alias("node"), "last").distinct()
    return members.unionByName(component_roots).withColumnRenamed("last", "group_id")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the higher id to the lower, and deduplicate."""
    return materialize(
        edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
        .distinct()
    )


def _relabel(df: DataFrame, columns: Sequence[str], roots: DataFrame) -> DataFrame:
    """Replace each id in ``columns`` with its root, if it has one. Expects distinct rows."""
    # Hash for salting first, because rows in a large tree become identical once relabelled.
    result_df = df.withColumn("_row", F.hash(*df.columns))
    for column in columns:
        root_lookup_df = roots.select(
            col("node").alias(column), col("last").alias("_root")
        )
        result_df = lookup(
            result_df, root_lookup_df, [column], spread_by=["_row"], keys_from=df
        )
        result_df = result_df.withColumn(column, coalesce("_root", column)).drop(
            "_root"
        )
    return result_df.drop("_row")
