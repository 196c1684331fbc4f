"""Streaming jobs that maintain price tables from the change stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from chronoshelf.functions.instants import (
    OPEN_END_TIMESTAMP,
    timestamp_lit,
    seconds_interval,
)
from chronoshelf.functions.keys import holds
from chronoshelf.operators.scd2 import NEXT_CHANGE_COLUMN
from chronoshelf.operators.skew import lookup_join
from chronoshelf.operators.timeline import Timeline, last_before
from chronoshelf.prices import CHANGE_SCHEMA, PRICE_DIMENSION
from chronoshelf.sources.batch_table import LatestRecordTable, UpsertTable
from chronoshelf.sources.history_tables import OutOfOrderHistory
from chronoshelf.streaming.job import StreamJob
from chronoshelf.workspace import materialize


class PriceHistoryJob(StreamJob):
    """Maintain SCD Type 2 history. A late change is inserted in order, ending the prior version."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._history = OutOfOrderHistory(
            spark, f"{folder}/history", CHANGE_SCHEMA, PRICE_DIMENSION
        )

    def has_applied(self, batch_id: int) -> bool:
        return self._history.holds_batch(batch_id)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._history.splice(batch, batch_id)

    def result(self) -> DataFrame:
        return self._history.versions().select("seq", *PRICE_DIMENSION.columns)


class CurrentPricesJob(StreamJob):
    """Maintain each product's latest price. A late change never overwrites a newer one."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._prices = LatestRecordTable(
            spark,
            f"{folder}/prices",
            CHANGE_SCHEMA,
            ["name"],
            PRICE_DIMENSION.change_order,
        )

    def has_applied(self, batch_id: int) -> bool:
        return self._prices.holds_batch(batch_id)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._prices.offer(batch.where(PRICE_DIMENSION.has_key()), batch_id)

    def result(self) -> DataFrame:
        return self._prices.read().select("name", "price", "seq", "changed_at")


class PriceLookupJob(StreamJob):
    """Resolve each point-in-time lookup to the change in effect for its product at `asked_at`.

    A lookup is resolved in the batch it arrives in, and recomputed whenever a change dated before
    its `asked_at` arrives late.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        result_schema = "lookup_id BIGINT, name STRING, asked_at TIMESTAMP_NTZ, seq BIGINT, price INT"
        self._history = OutOfOrderHistory(
            spark, f"{folder}/history", CHANGE_SCHEMA, PRICE_DIMENSION
        )
        self._answers = UpsertTable(
            spark,
            f"{folder}/answers",
            result_schema,
            ["lookup_id"],
            dated_by="asked_at",
            keyed_by=["name"],
        )

    @staticmethod
    def combine(lookups: DataFrame, changes: DataFrame) -> DataFrame:
        """Union the lookup and change streams into this job's input stream."""
        return lookups.select("lookup_id", "name", "asked_at").unionByName(
            changes.select("seq", "name", "price", "changed_at"),
            allowMissingColumns=True,
        )

    def has_applied(self, batch_id: int) -> bool:
        return self._answers.holds_batch(batch_id)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changes = batch.where("lookup_id IS NULL AND name IS NOT NULL")
        if not self._history.holds_batch(batch_id):
            self._history.splice(changes, batch_id)
        new_lookups = batch.where("lookup_id IS NOT NULL").select(
            "lookup_id", "name", "asked_at"
        )
        lookups = materialize(
            new_lookups.union(self._put_in_doubt(changes).select(new_lookups.columns))
        )
        self._answers.upsert(self._answer(lookups), batch_id)

    def result(self) -> DataFrame:
        return self._answers.read().select("lookup_id", "seq", "price")

    def _put_in_doubt(self, changes: DataFrame) -> DataFrame:
        """Return the stored results that may be stale because a new change predates the lookup."""
        earliest_changes = changes.groupBy("name").agg(
            F.min("changed_at").alias("earliest")
        )
        stored_results = self._answers.scan_touched(changes, "changed_at")
        return lookup_join(stored_results, earliest_changes, ["name"], "inner").where(
            "asked_at > earliest"
        )

    def _candidates(self, lookups: DataFrame) -> DataFrame:
        """Return stored changes that may be in effect between a product's first and last lookup."""
        time_ranges = lookups.groupBy("name").agg(
            F.min("asked_at").alias("earliest"), F.max("asked_at").alias("latest")
        )
        history = self._history.scan_touched(lookups, "asked_at")
        return (
            lookup_join(history, time_ranges, ["name"], "inner")
            .where(~holds(col(NEXT_CHANGE_COLUMN) < col("earliest")))
            .where("changed_at < latest")
            .selectExpr("name", "changed_at AS at", "seq", "price")
        )

    def _answer(self, lookups: DataFrame) -> DataFrame:
        events = lookups.withColumnRenamed("asked_at", "at").unionByName(
            materialize(self._candidates(lookups)), allowMissingColumns=True
        )
        is_lookup = col("lookup_id").isNotNull()
        change = col("change")
        is_in_effect = col("at").between(
            change["at"] + seconds_interval(1), timestamp_lit(OPEN_END_TIMESTAMP)
        )
        # Changes have a null lookup_id, so they sort after lookups with the same timestamp.
        order_by = ["at", "lookup_id", "seq"]
        return (
            Timeline.of(events, ["name"], order_by, drop_copies=True)
            .annotate(
                change=last_before(when(~is_lookup, struct("at", "seq", "price")))
            )
            .rows()
            .where(is_lookup)
            .select(
                "lookup_id",
                "name",
                col("at").alias("asked_at"),
                when(is_in_effect, change["seq"]).alias("seq"),
                when(is_in_effect, change["price"]).alias("price"),
            )
        )
