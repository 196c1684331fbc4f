"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the lowest-ranked of itself and its neighbours under a new
pseudo-random order. This shrinks any graph by a constant factor, so even a long chain needs only
O(log n) iterations, each cheaper than the last.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from chronoshelf.operators.skew import lookup_join
from chronoshelf.workspace import materialize

# An iteration costs several shuffles regardless of edge count, so finish small graphs in one task.
MAX_LINKS_IN_TASK = 100_000


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize(links.where(col("a") != col("b")).select(*endpoints).distinct())


def _choose_parents(links: DataFrame, seed: int) -> DataFrame:
    def random_rank(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("node")
        )

    neighbours = links.union(links.select("b", "a")).toDF("node", "neighbour")
    parent = least(random_rank("node"), F.min(random_rank("neighbour")))["node"]
    return materialize(neighbours.groupBy("node").agg(parent.alias("parent")))


def _replace_with_parents(
    rows: DataFrame, column: str, parents: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its parent, if it has one."""
    joined = lookup_join(rows, parents.toDF(column, "_parent"), [column], "left")
    return joined.withColumn(column, coalesce("_parent", column)).select(rows.columns)


def _run_local_union_find(links: DataFrame) -> DataFrame:
    """Find each node's root with union-find. The graph must be small enough for a single task."""

    def union_find(batches):
        parents = {}

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parents[find_root(a)] = find_root(b)
        if parents:
            nodes = list(parents)
            yield pa.record_batch(
                [nodes, [find_root(node) for node in nodes]], schema=batch.schema
            )

    return links.coalesce(1).mapInArrow(union_find, links.schema).toDF("node", "parent")


def components(
    links: DataFrame, max_links_in_task: int = MAX_LINKS_IN_TASK
) -> DataFrame:
    """Return each `node` with the minimum node (`least`) and `size` of its connected component.

    `links` is an edge list with two columns of the same type. Isolated nodes are omitted.
    """
    links = _canonicalize_edges(links.toDF("a", "b"))
    parent_mappings = []
    while links.count() > max_links_in_task:
        parents = _choose_parents(links, seed=len(parent_mappings))
        partly_contracted = materialize(_replace_with_parents(links, "a", parents))
        links = _canonicalize_edges(
            _replace_with_parents(partly_contracted, "b", parents)
        )
        parent_mappings.append(parents)
    roots = materialize(_run_local_union_find(links))
    for parents in reversed(parent_mappings):
        roots = materialize(_replace_with_parents(parents, "parent", roots))
    stats = roots.groupBy("parent").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    return lookup_join(roots, stats, ["parent"], "inner").drop("parent")
