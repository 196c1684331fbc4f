"""Materialize corpus-sized intermediate tables in the cluster's shared directory."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, spark_partition_id

from chronoshelf import workspace
from chronoshelf.session import overriding


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable zstd Parquet compression and shuffle file cleanup after each write.

    A written table survives executor loss, so its shuffle files are never read again.
    """
    with (
        overriding(spark, "spark.sql.parquet.compression.codec", "zstd"),
        overriding(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
    ):
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Compute and store `rows` once. Inside `removing_steps`, the table is deleted on exit."""
    with sparing_disk(rows.sparkSession):
        return workspace.materialize(rows)


def materialize_persistent(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but the table is retained after `removing_steps` exits."""
    with sparing_disk(rows.sparkSession):
        return workspace.Workspace(rows.sparkSession).store("result", rows)


def with_row_index(rows: DataFrame, order_by: str, index_name: str) -> DataFrame:
    """Add a zero-based index ordered by a unique column, nulls last, without a single-task sort."""
    sort_order = col(order_by).asc_nulls_last()
    partitioned = materialize(
        rows.repartitionByRange(sort_order).withColumn("_range", spark_partition_id())
    )
    partition_offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    # One row for each shuffle partition.
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", partition_offset.alias("_before"))
    )
    index_in_partition = (
        row_number().over(Window.partitionBy("_range").orderBy(sort_order)) - 1
    )
    return partitioned.join(broadcast(offsets), "_range").select(
        *rows.columns, (col("_before") + index_in_partition).alias(index_name)
    )
