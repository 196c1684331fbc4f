"""Quarantine storage for rejected rows, as plain Parquet partitioned by `batch`."""

from urllib.parse import quote

from pyspark.sql import DataFrame

from chronoshelf.sources.folder_table import BatchId
from chronoshelf.sources.hadoop import Folder


def add(rows: DataFrame, quarantine_path: str, batch: BatchId = None) -> None:
    """Append rows not already in the batch's partition, so that retries are idempotent."""
    spark = rows.sparkSession
    partition_value = "unnamed" if batch is None else quote(str(batch), safe="")
    folder = Folder(spark, f"{quarantine_path}/batch={partition_value}")
    if folder.names():
        rows = rows.exceptAll(spark.read.schema(rows.schema).parquet(folder.path))
    rows.write.parquet(folder.path, "append")
