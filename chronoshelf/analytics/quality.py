"""Data quality metrics for loaded tables and the change feed."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    grouping,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField

from chronoshelf.functions.instants import truncate_to_day, micros_between
from chronoshelf.operators.timeline import Timeline, max_before


def _profile_table(table_name: str, rows: DataFrame) -> DataFrame:
    count = col("_count")

    def build_stats(index: int, field: StructField) -> Column:
        value = col(field.name)
        is_this_column = col("_column") == index
        length = (
            F.length(value) if isinstance(field.dataType, StringType) else lit(None)
        )
        return struct(
            lit(table_name).alias("table_name"),
            lit(field.name).alias("column_name"),
            zeroifnull(F.sum(when(is_this_column, count))).alias("row_count"),
            zeroifnull(F.sum(when(is_this_column & value.isNull(), count))).alias(
                "null_count"
            ),
            F.count(value).alias("distinct_count"),
            zeroifnull(F.max(when(value.isNotNull(), count))).alias("top_count"),
            F.max(length.cast("int")).alias("max_length"),
        )

    column_index = array_position(array(*map(grouping, rows.columns)), 0) - 1
    return (
        rows.groupingSets([[name] for name in rows.columns], *rows.columns)
        .agg(column_index.alias("_column"), F.count("*").alias("_count"))
        .agg(
            array(*(build_stats(i, f) for i, f in enumerate(rows.schema))).alias(
                "columns"
            )
        )
        .select(inline("columns"))
    )


def profile_tables(**tables: DataFrame) -> DataFrame:
    """Compute exact row, null, distinct and most-frequent-value counts for every column.

    Each table is scanned once, and value counts are partially aggregated before the shuffle.
    """
    return reduce(
        DataFrame.union, (_profile_table(name, rows) for name, rows in tables.items())
    )


def compute_feed_health(changes: DataFrame) -> DataFrame:
    """Count deliveries and distinct, incomplete and out-of-order changes per arrival day."""
    day = truncate_to_day("received_at").alias("received_day")
    name = col("name")
    changed_at = col("changed_at")
    is_out_of_order = changed_at < col("newest_so_far")
    metrics = (
        Timeline.of(changes, ["name"], ["received_at", "seq"], drop_copies=True)
        .annotate(newest_so_far=max_before(changed_at))
        .rows()
        .groupBy(day)
        .agg(
            F.count("*").alias("changes"),
            count_if(name.isNull() | col("price").isNull()).alias("incomplete"),
            count_if(name.isNotNull() & is_out_of_order).alias("out_of_order"),
            F.max(micros_between(changed_at, "received_at")).alias("max_delay_micros"),
        )
    )
    return (
        changes.groupBy(day)
        .agg(F.count("*").alias("deliveries"))
        .join(metrics, "received_day")
    )
