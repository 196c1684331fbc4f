"""Exactly-once ingestion of incoming rows and files."""

import secrets

from pyspark.sql import DataFrame, SparkSession

from chronoshelf.functions.instants import truncate_to_day
from chronoshelf.operators.skew import cluster_by
from chronoshelf.schemas import (
    CATALOG_CSV_SCHEMA,
    PRICE_CHANGES_SCHEMA,
    PRODUCTS_SCHEMA,
)
from chronoshelf.sources import csv_files, deliveries, files, workbook_import, workbooks
from chronoshelf.sources.batch_table import BatchTable, LatestRecordTable
from chronoshelf.sources.hadoop import Folder
from chronoshelf.streaming.job import (
    StreamJob,
    get_affected_dates,
    deduplicate_new_changes,
)
from chronoshelf.workspace import materialize


class ChangeLandingJob(StreamJob):
    """Write changes as plain Parquet that any tool can read, partitioned by `changed_at` date.

    Each batch appends only the changes missing from its date partitions. Redelivered changes and
    replayed or partially written batches therefore cause no duplicates, without any extra state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._days = Folder(spark, f"{folder}/days")

    def has_applied(self, batch_id: int) -> bool:
        return False

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changes = batch.withColumn("change_day", truncate_to_day("changed_at"))
        affected_partitions = {f"change_day={day}" for day in get_affected_dates(batch)}
        existing_partitions = sorted(
            affected_partitions.intersection(self._days.names())
        )
        new_changes = (
            deduplicate_new_changes(changes, self._read(*existing_partitions))
            if existing_partitions
            else changes.distinct()
        )
        # A random attempt ID prevents this write from committing files left pending by a crash.
        write_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        clustered = cluster_by(new_changes, ["change_day"], sample_from=changes)
        clustered.write.options(**write_options).parquet(
            self._days.path, "append", "change_day"
        )

    def result(self) -> DataFrame:
        return self._read("")

    def _read(self, *subfolders: str) -> DataFrame:
        reader = self.spark.read.schema(f"{PRICE_CHANGES_SCHEMA}, change_day DATE")
        paths = (f"{self._days.path}/{name}" for name in subfolders)
        return reader.option("basePath", self._days.path).parquet(*paths)


def _include_empty_files(
    batch: DataFrame, inbox: str, pattern: str, rejected_files: DataFrame
) -> DataFrame:
    """Return the batch's paths plus new empty files, which trigger a batch but are not in it."""
    empty_files = (
        files.list_files(batch.sparkSession, inbox, pattern)
        .where("length = 0")
        .select("path")
    )
    return batch.select("path").union(
        files.filter_new_files(empty_files, rejected_files)
    )


class WorkbookIngestJob(StreamJob):
    """Ingest the rows of every valid workbook that arrives in `inbox`."""

    def __init__(self, spark: SparkSession, folder: str, inbox: str):
        super().__init__(spark, folder)
        self._inbox = inbox
        self._import = workbook_import.WorkbookImport(spark, f"{folder}/import")

    def has_applied(self, batch_id: int) -> bool:
        return self._import.holds_batch(batch_id)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_files = _include_empty_files(
            batch, self._inbox, workbooks.PATTERN, self.rejected()
        )
        self._import.add(new_files, batch_id)

    def result(self) -> DataFrame:
        return self._import.rows()

    def rejected(self) -> DataFrame:
        """Return the rejected workbooks, from which no rows were loaded."""
        return workbook_import.rejected(self._import.scan())


class CatalogUpsertJob(StreamJob):
    """Upsert the latest record per product ID from CSVs in `inbox`, named as in `deliveries`."""

    def __init__(self, spark: SparkSession, folder: str, inbox: str):
        super().__init__(spark, folder)
        self._inbox = inbox
        metadata_schema = "delivered_at TIMESTAMP_NTZ, file_id BIGINT, record_no BIGINT"
        order_by = ["delivered_at", "file_id", "record_no"]
        record_schema = f"{PRODUCTS_SCHEMA}, {metadata_schema}"
        self._catalog = LatestRecordTable(
            spark, f"{folder}/catalog", record_schema, ["id"], order_by
        )
        self._quarantine = BatchTable(
            spark, f"{folder}/quarantine", csv_files.BAD_RECORD_SCHEMA
        )

    def has_applied(self, batch_id: int) -> bool:
        return self._catalog.holds_batch(batch_id)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_files = _include_empty_files(
            batch, self._inbox, csv_files.PATTERN, self.quarantined()
        )
        validation_results = materialize(csv_files.check(new_files, CATALOG_CSV_SCHEMA))
        if not self._quarantine.holds_batch(batch_id):
            self._quarantine.write(csv_files.bad(validation_results), batch_id)
        valid_records = deliveries.with_arrival(
            csv_files.good(validation_results).where("id IS NOT NULL")
        )
        self._catalog.offer(valid_records, batch_id)

    def result(self) -> DataFrame:
        return self._catalog.read().drop("delivered_at", "record_no")

    def quarantined(self) -> DataFrame:
        """Return the records and files that failed validation."""
        return self._quarantine.read()
