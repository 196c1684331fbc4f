"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from chronoshelf.functions.instants import truncate_to_day
from chronoshelf.operators.skew import prefilter_by_keys
from chronoshelf.sources.batch_table import BatchTable
from chronoshelf.workspace import removing_steps


class StreamJob(ABC):
    """A stream consumer that stores all of its state in one folder.

    A new instance using the same folder resumes where the previous one stopped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def has_applied(self, batch_id: int) -> bool:
        """Return whether the batch's final write has been committed."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch to the stored state. An earlier attempt may have partially applied it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed batch."""

    @removing_steps()
    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self.has_applied(batch_id):
            self.apply(batch, batch_id)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger at an `interval` such as `1 minute`."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = stream.writeStream.foreachBatch(self.process).trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.folder}/offsets")


def get_affected_dates(changes: DataFrame) -> list[date]:
    """Return a batch's distinct `changed_at` dates, which are few enough to collect safely."""
    return [
        day
        for (day,) in changes.select(truncate_to_day("changed_at")).distinct().collect()
    ]


def deduplicate_new_changes(changes: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct changes whose `seq` is not already in `existing`."""
    existing_keys = prefilter_by_keys(existing.select("seq"), changes, ["seq"])
    # The join co-locates duplicates, so distinct() needs no additional shuffle.
    return changes.join(existing_keys, "seq", "left_anti").distinct()


class ChangeJournal(BatchTable):
    """A deduplicated log of all changes, each tagged with the `batch_id` it first arrived in."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        super().__init__(
            spark, root, f"{schema}, batch_id BIGINT", dated_by="changed_at"
        )

    def record(
        self, changes: DataFrame, batch_id: int, affected_dates: list[date]
    ) -> DataFrame:
        """Append the new changes and return them as stored.

        Duplicates of a change share its date, so only `affected_dates` are scanned for them.
        """
        if not self.holds_batch(batch_id):
            with_batch_id = changes.withColumn("batch_id", lit(batch_id)).select(
                self.schema.names
            )
            self.write(
                deduplicate_new_changes(with_batch_id, self.scan_days(affected_dates)),
                batch_id,
            )
        return self.scan(self.commits.latest().parts[-1:]).where(
            col("batch_id") == batch_id
        )
