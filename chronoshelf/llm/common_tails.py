"""The last fragment of the Jaccard join: links based only on high-frequency n-grams (the tail).

Only documents that consist mostly of common n-grams can have such links, but they occur in large
groups. Three exact steps reduce the work, and none of them emits all the pairs in a group.

1. Group documents with the same size and tail into one equivalence class.
2. Apply prefix filtering: two classes can link only if they share an n-gram that is among the
   rarest of both. The smallest class ID for each such n-gram is its leader, and classes are
   bucketed by leader.
3. Split buckets into blocks of bounded size. A task compares a pair of blocks (a tile) by matrix
   multiplication, and returns only each class's link count and one class it is connected to.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from chronoshelf.llm.similarity import meets_jaccard_threshold
from chronoshelf.llm.steps import materialize
from chronoshelf.operators.skew import lookup_join

BLOCK_CLASSES = 1024
_BLOCK_GRAMS = 1 << 20
_MATRIX_COLUMNS = 4096


def _find_prefix_ngrams(classes: DataFrame, percent: int) -> DataFrame:
    """Return the `leaders` (bucket keys) of each class that shares a prefix n-gram with another."""
    max_misses = col("tail_size") - floor((col("size") * percent + 99) / 100)
    ngrams = classes.select(
        "id", max_misses.alias("may_miss"), explode("tail").alias("gram")
    )
    rarest_first = Window.partitionBy("id").orderBy("count", "gram")
    prefixes = materialize(
        lookup_join(ngrams, ngrams.groupBy("gram").count(), ["gram"], "inner")
        .withColumn("rank", row_number().over(rarest_first))
        .where((col("rank") <= col("may_miss") + 1) & (col("count") > 1))
        .select("id", "gram")
    )
    leaders = prefixes.groupBy("gram").agg(
        F.min("id").alias("leader"), count("*").alias("led")
    )
    shared_prefixes = lookup_join(
        prefixes, leaders.where(col("led") > 1), ["gram"], "inner"
    )
    return shared_prefixes.groupBy("id").agg(collect_set("leader").alias("leaders"))


def _tiles(candidates: DataFrame, percent: int) -> DataFrame:
    """Replicate each class to every block pair (`low`, `high`) that includes its own `block`."""
    members = candidates.withColumn("leader", explode("leaders"))
    n_blocks = ceil(
        greatest(count("*") / BLOCK_CLASSES, F.sum("tail_size") / _BLOCK_GRAMS)
    )
    buckets = members.groupBy("leader").agg(
        n_blocks.alias("blocks"), F.min("size").alias("least")
    )
    return (
        lookup_join(members, buckets, ["leader"], "inner")
        .where(
            meets_jaccard_threshold(
                col("tail_size"), col("size"), col("least"), percent
            )
        )
        .withColumn("block", pmod(xxhash64("id"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(
            "leader", "low", "high", "block", "id", "members", "size", "tail", "leaders"
        )
    )


def _count_overlaps(
    left: pa.ListArray, right: pa.ListArray, below: int | None = None
) -> np.ndarray:
    """Return pairwise intersection sizes, counting only values less than `below` if it is set."""
    shared = np.intersect1d(left.flatten().to_numpy(), right.flatten().to_numpy())
    shared = shared if below is None else shared[shared < below]

    def multi_hot(sets: pa.ListArray, columns: np.ndarray) -> np.ndarray:
        values = sets.flatten().to_numpy()
        rows = sets.value_parent_indices().to_numpy()
        in_range = np.flatnonzero((values >= columns[0]) & (values <= columns[-1]))
        positions = np.searchsorted(columns, values[in_range])
        is_match = columns[positions] == values[in_range]
        matrix = np.zeros((len(sets), len(columns)), np.float32)
        matrix[rows[in_range[is_match]], positions[is_match]] = 1
        return matrix

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared), _MATRIX_COLUMNS):
        columns = shared[start : start + _MATRIX_COLUMNS]
        overlaps += (multi_hot(left, columns) @ multi_hot(right, columns).T).astype(
            np.int64
        )
    return overlaps


def _find_component_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges (`a`, `b`)."""
    parents = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
        roots_differ = parents[a] != parents[b]
        a = parents[a[roots_differ]]
        b = parents[b[roots_differ]]
    return parents


def _compare_tiles(tiles: DataFrame, percent: int) -> DataFrame:
    def compare_blocks(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        leader, low, high = (value.as_py() for value in key)
        ids, member_counts, sizes = (
            tile[name].to_numpy() for name in ("id", "members", "size")
        )
        left, right = (
            np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
        )
        tails = tile["tail"].combine_chunks()
        leaders = tile["leaders"].combine_chunks()

        overlaps = _count_overlaps(tails.take(left), tails.take(right))
        is_linked = meets_jaccard_threshold(
            overlaps, sizes[left, None], sizes[right], percent
        )
        # Count a pair that shares several buckets only once, under its smallest shared leader.
        is_linked &= (
            _count_overlaps(leaders.take(left), leaders.take(right), below=leader) == 0
        )
        rows, columns = np.nonzero(np.triu(is_linked, 1) if low == high else is_linked)
        a, b = left[rows], right[columns]

        degrees = np.zeros(len(ids), np.int64)
        np.add.at(degrees, a, member_counts[b])
        np.add.at(degrees, b, member_counts[a])
        result = pa.table(
            {
                "id": ids,
                "root": ids[_find_component_roots(a, b, len(ids))],
                "links": degrees,
            }
        )
        return result.filter(degrees > 0)

    # Repartition, or Spark would reuse the bucket partitioning and colocate all of a bucket's tiles.
    by_tile = tiles.repartition("leader", "low", "high").groupBy(
        "leader", "low", "high"
    )
    return by_tile.applyInArrow(compare_blocks, "id BIGINT, root BIGINT, links BIGINT")


def find_tail_links(sets: DataFrame, percent: int) -> DataFrame:
    """Return each `id` linked to others by tail overlap alone, with its count of such `links`.

    `sets` has `id`, `size`, a sorted `tail` and `tail_size`. The `joined_to` output column is a
    sparse adjacency list that gives the same connected components as the full set of links.
    """
    size = col("size")
    tail_size = col("tail_size")
    class_key = struct(
        xxhash64(size, "tail").alias("high"), xxhash64("tail", size).alias("low")
    )
    members = sets.where((tail_size > 0) & (100 * tail_size >= percent * size))
    members = members.withColumn("kind", class_key)
    classes = materialize(
        members.groupBy("kind", size, tail_size).agg(
            F.min("id").alias("id"),
            count("*").alias("members"),
            first("tail").alias("tail"),
        )
    )
    candidates = materialize(classes.join(_find_prefix_ngrams(classes, percent), "id"))
    inter_class_links = (
        _compare_tiles(_tiles(candidates, percent), percent)
        .groupBy("id")
        .agg(F.sum("links").alias("links"), collect_set("root").alias("roots"))
    )
    intra_class_degree = when(
        meets_jaccard_threshold(tail_size, size, size, percent), col("members") - 1
    ).otherwise(0)
    linked_classes = classes.join(inter_class_links, "id", "left").select(
        "kind",
        col("id").alias("first"),
        (intra_class_degree + coalesce("links", lit(0))).alias("links"),
        "roots",
    )
    linked_classes = materialize(linked_classes.where(col("links") > 0))
    neighbors = when(col("id") == col("first"), col("roots")).otherwise(array("first"))
    documents = lookup_join(
        members.select("id", "kind"), linked_classes, ["kind"], "inner"
    )
    return documents.select("id", "links", neighbors.alias("joined_to"))
