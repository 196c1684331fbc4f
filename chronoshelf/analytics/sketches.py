"""Single-pass approximations using mergeable sketches. Shuffle size is independent of row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from chronoshelf.functions.instants import (
    truncate_to_day,
    timestamp_lit,
    micros_between,
    truncate_to_month,
)

# 2 ** 14 registers give a standard error of 0.8 percent.
_HLL_BITS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# A frequent-items sketch tracking k items has a count error of at most 3.5 / k of all rows.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_TASKS = 256


def approx_count_repriced_products(changes: DataFrame) -> DataFrame:
    """Estimate the number of distinct products repriced per day, per month and overall."""
    name = col("name")
    grain = (
        when(grouping("day") == 0, "day")
        .when(grouping("month") == 0, "month")
        .otherwise("all")
    )
    return (
        changes.where(name.isNotNull())
        .groupBy(truncate_to_day("changed_at").alias("day"))
        # Hash names first: the sketch ignores empty strings, which are valid names here.
        .agg(hll_sketch_agg(xxhash64(name), _HLL_BITS).alias("sketch"))
        .withColumns({"month": truncate_to_month("day"), "seen_on": col("day")})
        .rollup("month", "day")
        .agg(
            grain.alias("grain"),
            coalesce("day", "month", F.min("seen_on")).alias("period_start"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_names"),
        )
        .drop("month", "day")
    )


def approx_lifetime_percentiles(history: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 lifetime of closed versions, by start month."""
    start, end = col("start_dt"), col("end_dt")
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        micros_between(start, end), [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        history.where((start <= end) & (end < timestamp_lit("2999-01-01")))
        .groupBy(truncate_to_month(start).alias("month_start"))
        .agg(
            count("*").alias("versions"),
            *(
                (quantiles[i] / 1e6).alias(f"p{p}_seconds")
                for i, p in enumerate(percentiles)
            ),
        )
    )


def find_most_repriced(
    changes: DataFrame, min_share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Find heavy hitters: all names that account for at least `min_share` of deliveries.

    Regardless of row order, the sketch never undercounts and overcounts by at most `error` of all
    deliveries, so no name below `min_share - error` is returned. Sketches are merged in two stages
    so that no single task has to merge them all.
    """
    max_tracked = int(_FREQUENT_ITEMS_ERROR / error)
    top_k = int(1 / (min_share - error)) + 1
    sketch_sql = f"approx_top_k_accumulate(name, {max_tracked})"
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        changes.where("name IS NOT NULL")
        .select(
            "name", pmod(spark_partition_id(), lit(_MERGE_TASKS)).alias("merge_task")
        )
        .groupBy("merge_task")
        .agg(expr(sketch_sql).alias("sketch"), count("*").alias("rows"))
        # Spark fails when merging zero sketches; a constant key yields no groups on empty input.
        .groupBy(lit("all"))
        .agg(expr(top_k_sql).alias("top"), F.sum("rows").alias("total"))
        .select(inline("top"), "total")
        .where(col("count") / col("total") >= min_share)
        .select(col("item").alias("name"), col("count").alias("deliveries"))
    )
