"""Monitoring jobs for the price change stream: hourly counts, alerts and repricing sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from chronoshelf.functions.instants import truncate_to_hour, seconds_interval
from chronoshelf.functions.keys import holds
from chronoshelf.operators.skew import lookup_join, prefilter_by_keys
from chronoshelf.operators.timeline import Timeline, last_before, max_before
from chronoshelf.prices import CHANGE_SCHEMA
from chronoshelf.sources.batch_table import UpsertTable
from chronoshelf.streaming.job import ChangeJournal, StreamJob, get_affected_dates
from chronoshelf.workspace import materialize


class HourlyCountsJob(StreamJob):
    """Maintain exact counts of changes, distinct products and invalid prices per clock hour.

    Distinct counts are not additive, so every hour affected by a batch is recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counts_schema = "hour_start TIMESTAMP_NTZ, changes BIGINT, distinct_names BIGINT, bad_prices BIGINT"
        self._journal = ChangeJournal(spark, f"{folder}/changes", CHANGE_SCHEMA)
        self._counts = UpsertTable(
            spark, f"{folder}/counts", counts_schema, ["hour_start"]
        )

    def has_applied(self, batch_id: int) -> bool:
        return self._counts.holds_batch(batch_id)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        affected_dates = get_affected_dates(batch)
        self._journal.record(batch, batch_id, affected_dates)
        hour = truncate_to_hour("changed_at").alias("hour_start")
        changes = self._journal.scan_days(affected_dates).select(hour, "name", "price")
        counts = (
            prefilter_by_keys(changes, batch.select(hour), ["hour_start"])
            .groupBy("hour_start")
            .agg(
                count("*").alias("changes"),
                count_distinct("name").alias("distinct_names"),
                count_if(~holds(col("price") > 0)).alias("bad_prices"),
            )
        )
        self._counts.upsert(counts, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()


class PriceJumpAlertsJob(StreamJob):
    """Emit one alert per change that is at least `factor` times above or below the list price.

    `list_prices` has one row (`name`, `list_price`) per product, and is read for every batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, list_prices: DataFrame, factor: int = 2
    ):
        super().__init__(spark, folder)
        self._list_prices = list_prices
        self._factor = factor
        alert_schema = f"{CHANGE_SCHEMA}, list_price INT, direction STRING"
        self._alerts = ChangeJournal(spark, f"{folder}/alerts", alert_schema)

    def has_applied(self, batch_id: int) -> bool:
        return self._alerts.holds_batch(batch_id)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        price = col("price").cast("long")
        list_price = col("list_price").cast("long")
        direction = when(price >= list_price * self._factor, "up").when(
            price * self._factor <= list_price, "down"
        )
        with_list_price = lookup_join(batch, self._list_prices, ["name"], "inner")
        alerts = with_list_price.withColumn("direction", direction).where(
            "direction IS NOT NULL"
        )
        self._alerts.record(alerts, batch_id, get_affected_dates(batch))

    def result(self) -> DataFrame:
        return self._alerts.read().select(
            "seq", "name", "price", "list_price", "direction"
        )


class RepricingSessionsJob(StreamJob):
    """Sessionize each product's changes, allowing at most `gap_minutes` between consecutive ones.

    Single changes are stored as sessions too, since a late change may extend or merge them.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(spark, folder)
        session_schema = (
            "name STRING, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, changes BIGINT, "
            "low_price INT, high_price INT"
        )
        self._gap = seconds_interval(60 * gap_minutes)
        self._journal = ChangeJournal(spark, f"{folder}/changes", CHANGE_SCHEMA)
        self._sessions = UpsertTable(
            spark,
            f"{folder}/sessions",
            session_schema,
            ["name", "first_at"],
            dated_by="last_at",
            keyed_by=["name"],
        )

    def has_applied(self, batch_id: int) -> bool:
        return self._sessions.holds_batch(batch_id)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_changes = self._journal.record(
            batch.where("name IS NOT NULL"), batch_id, get_affected_dates(batch)
        )
        singleton_sessions = new_changes.selectExpr(
            "name",
            "changed_at AS first_at",
            "changed_at AS last_at",
            "1L AS changes",
            "price AS low_price",
            "price AS high_price",
            "seq",
        )
        changes_with_lookback = new_changes.withColumn(
            "reach", col("changed_at") - self._gap
        )
        session_records = self._sessions.scan_touched(changes_with_lookback, "reach")
        candidate_sessions = materialize(
            self._within_reach(session_records, changes_with_lookback)
        )
        partial_sessions = singleton_sessions.unionByName(
            candidate_sessions, allowMissingColumns=True
        )
        timeline = Timeline.of(partial_sessions, ["name"], ["first_at", "seq"])
        self._sessions.upsert(self._merge(timeline), batch_id)

    def result(self) -> DataFrame:
        # Filtering before resolve() is safe: sessions never shrink and tombstones keep their count.
        return self._sessions.resolve(self._sessions.scan().where("changes > 1"))

    def _within_reach(
        self, session_records: DataFrame, changes_with_lookback: DataFrame
    ) -> DataFrame:
        """Return the stored sessions that end late enough to merge with a new change.

        A session's end time never decreases, so if any of its records match, the latest one does.
        """
        cutoffs = changes_with_lookback.groupBy("name").agg(
            F.min("reach").alias("reach")
        )
        candidates = lookup_join(session_records, cutoffs, ["name"], "inner").where(
            "last_at >= reach"
        )
        return self._sessions.resolve(candidates.drop("reach"))

    def _merge(self, timeline: Timeline) -> DataFrame:
        """Return new or updated sessions, plus tombstones for stored sessions merged into them."""
        first_at = col("first_at")
        is_new = col("seq").isNotNull()
        session_start = when(
            ~holds(first_at <= col("end_so_far") + self._gap), first_at
        )
        is_superseded = ~is_new & (first_at != col("session"))
        # Every row is aggregated into its session; a superseded session also emits a tombstone.
        deleted_flags = when(is_superseded, lit([False, True])).otherwise(lit([False]))
        return (
            timeline.annotate(end_so_far=max_before(col("last_at")))
            .annotate(session=last_before(session_start))
            .rows()
            .withColumn("session", coalesce(session_start, "session"))
            .withColumn("deleted", explode(deleted_flags))
            .withColumn(
                "first_at", when(col("deleted"), first_at).otherwise(col("session"))
            )
            .groupBy("name", "first_at", "deleted")
            .agg(
                F.max("last_at").alias("last_at"),
                F.sum("changes").alias("changes"),
                F.min("low_price").alias("low_price"),
                F.max("high_price").alias("high_price"),
                bool_or(is_new).alias("grew"),
            )
            .where("grew OR deleted")
        )
