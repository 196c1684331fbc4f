"""Replay stored rows through a streaming job in arrival order.

Used to backfill a job's table from historical data before switching the job to the live feed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from chronoshelf.functions.instants import timestamp_lit
from chronoshelf.operators.skew import get_shuffle_partitions
from chronoshelf.session import LISTING_PARALLELISM_KEY, overriding
from chronoshelf.sources import files
from chronoshelf.streaming.job import StreamJob

NUM_REPLAY_BATCHES = 3
_FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class ParquetFeed:
    """A feed of rows delivered as Parquet files. `arrived_at` names the arrival time column."""

    rows: DataFrame
    arrived_at: str
    inbox: str

    def portions(self, num_batches: int) -> list[DataFrame]:
        """Split the rows by arrival time into batches of roughly equal size."""
        arrival_time = col(self.arrived_at)
        fractions = [index / num_batches for index in range(1, num_batches)]
        quantiles = percentile_approx(arrival_time, fractions, accuracy=100).cast(
            "array<string>"
        )
        boundaries = self.rows.agg(quantiles).first()[0] or []
        batch_index = sum(
            (
                (arrival_time > timestamp_lit(boundary)).cast("int")
                for boundary in boundaries
            ),
            lit(0),
        )
        return [self.rows.where(batch_index == index) for index in range(num_batches)]

    def deliver(self, batch: DataFrame) -> None:
        batch.write.parquet(self.inbox, "append")

    def stream(self) -> DataFrame:
        reader = self.rows.sparkSession.readStream.schema(self.rows.schema)
        return reader.option("maxFilesPerTrigger", _FILES_PER_BATCH).parquet(self.inbox)


@dataclass(frozen=True)
class FileFeed(ParquetFeed):
    """A feed in which each row holds a whole file, which `unpack` writes to the inbox.

    The inbox is polled whenever the stream is opened. The arrival log is kept in a sibling folder.
    """

    unpack: Callable[[DataFrame, str], str]
    pattern: str

    def deliver(self, batch: DataFrame) -> None:
        self.unpack(batch, self.inbox)

    def stream(self) -> DataFrame:
        log_path = f"{self.inbox.rstrip('/')}_arrivals"
        arrival_log = files.ArrivalLog(
            self.rows.sparkSession, self.inbox, self.pattern, log_path
        )
        arrival_log.poll()
        return arrival_log.stream()


def replay(
    job_factory: Callable[[], StreamJob],
    *feeds: ParquetFeed,
    combine: Callable[..., DataFrame] = lambda stream: stream,
    num_batches: int = NUM_REPLAY_BATCHES,
) -> DataFrame:
    """Replay the feeds in batches and return the job's result.

    A new job instance runs to completion for each batch, so every batch after the first resumes
    from persisted state alone. `combine` merges the streams of multiple feeds into one.
    """
    for feed_batches in zip(*(feed.portions(num_batches) for feed in feeds)):
        for feed, batch in zip(feeds, feed_batches):
            feed.deliver(batch)
        job = job_factory()
        with overriding(
            job.spark, LISTING_PARALLELISM_KEY, get_shuffle_partitions(job.spark)
        ):
            job.start(combine(*(feed.stream() for feed in feeds))).awaitTermination()
    return job.result()
