"""Exact medians without collecting a group's values in one task, as Spark's `median` does."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from chronoshelf.operators.timeline import Timeline, sum_before, sum_per_key


def compute_medians(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    identity: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Compute the `median` of a non-null column and the group `size` for each key.

    Each row counts `weight` times. Rows are deduplicated on key, value and `identity`.
    """
    weight = lit(1) if weight is None else weight
    weight_before = col("_before")
    total_weight = col("size")
    # One or two rows span the midpoint of the sorted group.
    is_median_row = (weight_before * 2 <= total_weight) & (
        (weight_before + weight) * 2 >= total_weight
    )
    return (
        Timeline.of(rows, keys, [value_col, *identity], drop_copies=True)
        .annotate(_before=sum_before(weight), size=sum_per_key(weight))
        .rows()
        .where(is_median_row)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"), F.max(total_weight).alias("size"))
    )
