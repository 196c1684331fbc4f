"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target divided by its size. Each document is emitted floor(rate)
times, and once more if a random value seeded by its id is below the rate's fractional part.

- A null source is treated like any other. A source with no positive weight, or with zero size,
  gets a target of 0 and emits nothing.
- A null size counts as 0. Such a document is still emitted at its source's rate.
- Duplicate rows are counted separately. Rows with the same id, including null, share a random value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from chronoshelf.llm.rows import pack_row, unpack_row, uniform
from chronoshelf.llm.steps import materialize, with_row_index
from chronoshelf.operators.skew import lookup_join


def _null_safe_source_key(source: str) -> Column:
    """Wrap the source column in a struct to make a null-safe join key."""
    return struct(col(source).alias("name"))


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...], source: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order with nulls last."""
    sources = with_row_index(
        docs.select(col(source).alias("source")).distinct(), "source", "number"
    )
    weight = lit([float(weight) for weight in cycle])[col("number") % len(cycle)]
    return sources.select("source", weight.alias("weight"))


def _solve_size_per_weight(sources: DataFrame, share: float, max_rate: float) -> float:
    """Find the scale at which the targets, min(scale * weight, max_rate * size), sum to the budget.

    Each iteration redistributes the remaining budget among uncapped sources, until no more are capped.
    """
    scale, prev_capped_count = 0.0, -1
    while True:
        is_capped = col("weight") * scale >= col("size") * max_rate
        has_weight = col("weight") > 0
        totals = sources.agg(
            (F.sum("size") * share).alias("budget"),
            F.sum(
                when(is_capped & has_weight, col("size") * max_rate).otherwise(0)
            ).alias("used"),
            F.sum(when(~is_capped & has_weight, col("weight"))).alias("free_weight"),
            count_if(is_capped).alias("capped"),
        ).first()
        if not totals.free_weight or totals.capped <= prev_capped_count:
            return scale
        scale = (totals.budget - totals.used) / totals.free_weight
        prev_capped_count = totals.capped


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    share: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
    id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, and its number of `copies`.

    `weights` has the columns `source` and `weight`; weights for the same source are summed. A budget
    of `share` times the total size is split into targets by weight. Each target is capped at
    `max_rate` times its source's size, and the excess is redistributed to the other sources.
    """
    rows = pack_row(
        docs,
        key=_null_safe_source_key(source),
        size=coalesce(size.cast("long"), lit(0)),
        draw=uniform(lit(seed), col(id)),
    )
    sizes = rows.groupBy("key").agg(F.sum("size").alias("size"))
    weights = weights.groupBy(_null_safe_source_key("source").alias("key")).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    weight = greatest("weight", lit(0.0))
    sources = materialize(
        sizes.join(weights, "key", "left").withColumn("weight", weight)
    )

    scale = _solve_size_per_weight(sources, float(share), float(max_rate))
    target = least(col("weight") * scale, col("size") * float(max_rate))
    targets = sources.select(
        "key", col("size").alias("source_size"), target.alias("target")
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    copies = floor(rate) + (col("draw") < rate - floor(rate)).cast("long")
    allocations = lookup_join(rows, targets, ["key"], "inner").withColumn(
        "copies", copies
    )
    return unpack_row(allocations, "size", "source_size", "target", "copies")


def repeat(allocations: DataFrame) -> DataFrame:
    """Build the mixed dataset by emitting each row `copies` times, with a zero-based `copy` index."""
    rows = pack_row(allocations.where(col("copies") > 0), last=col("copies") - 1)
    return unpack_row(
        rows.withColumn("copy", explode(sequence(lit(0), "last"))), "copy"
    )
