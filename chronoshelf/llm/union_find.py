"""Union-find over an edge table, using only joins and aggregations.

Each iteration attaches every node to its smallest neighbour, compresses paths by pointer jumping,
and replaces edge endpoints with their roots. Every two iterations at least halve the number of
nodes that still have edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from chronoshelf.llm.steps import materialize
from chronoshelf.operators.skew import lookup_join


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("a", "b").alias("a"), least("a", "b").alias("b")
    return materialize(edges.where(col("a") != col("b")).select(*endpoints).distinct())


def _replace_with_parents(rows: DataFrame, column: str, forest: DataFrame) -> DataFrame:
    """Replace each node in `column` with its parent, if any. `lifted` flags the replaced nodes."""
    joined = lookup_join(rows, forest.toDF(column, "parent"), [column], "left")
    updates = {column: coalesce("parent", column), "lifted": col("parent").isNotNull()}
    return joined.withColumns(updates).drop("parent")


def _compress_paths(forest: DataFrame) -> DataFrame:
    while True:
        compressed = materialize(_replace_with_parents(forest, "root", forest))
        forest = compressed.select("node", "root")
        if compressed.where("lifted").isEmpty():
            return forest


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` must have two columns of the same orderable type. Edges with a null endpoint are
    ignored.
    """
    edges = _canonicalize_edges(edges.toDF("a", "b"))
    forests = []
    while not edges.isEmpty():
        parents = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("root"))
        forests.append(_compress_paths(materialize(parents)))
        edges = _canonicalize_edges(
            _replace_with_parents(
                _replace_with_parents(edges, "a", forests[-1]), "b", forests[-1]
            )
        )
    roots = forests.pop() if forests else edges.toDF("node", "root")
    for forest in reversed(forests):
        roots = materialize(
            _replace_with_parents(forest, "root", roots)
            .select("node", "root")
            .union(roots)
        )
    return roots
