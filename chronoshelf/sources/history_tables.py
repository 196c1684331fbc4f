"""Persistent SCD Type 2 history tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, substr, when, xxhash64

from chronoshelf.functions.instants import (
    truncate_to_day,
    timestamp_lit,
    truncate_to_month,
    get_current_timestamp,
)
from chronoshelf.functions.keys import holds
from chronoshelf.operators import scd2, temporal
from chronoshelf.operators.dimension import Dimension
from chronoshelf.operators.skew import lookup_join
from chronoshelf.restart import PreCommitHook
from chronoshelf.sources import quarantines, tables
from chronoshelf.sources.batch_table import BatchTable
from chronoshelf.sources.folder_table import BatchId, FolderTable, parse_partition_value
from chronoshelf.workspace import materialize, removing_steps

_OPEN = "open"
_CLOSED = "closed"
_ARCHIVE = "archive-"


class LateChangeError(ValueError):
    """Raised when a change is older than the open version it would close."""


class HistoryTable:
    """A named SCD Type 2 table for changes that arrive in chronological order.

    Versions are partitioned by `shelf`: open, closed, and one partition per archived month. Changes
    never modify closed versions, so a batch reads and overwrites only the open partition and appends
    to the closed one, in a single commit. Its cost does not grow with the length of the history.

    A catalog view of the same name is updated after each commit to support SQL queries.
    """

    def __init__(self, spark: SparkSession, name: str, schema: str, dim: Dimension):
        self._spark = spark
        self._name = name
        self._dim = dim
        location = tables.get_table_location(spark, name)
        storage_schema = f"{schema}, shelf STRING"
        self._table = FolderTable(
            spark, location, storage_schema, partition_by="shelf", dated_by=dim.end
        )

    def create(self, *, if_absent: bool = False) -> None:
        """Create an empty history table. If one exists, keep it with `if_absent`; otherwise raise."""
        latest_commit = self._table.commits.latest()
        in_catalog = self._spark.catalog.tableExists(self._name)
        if latest_commit.number == 0 and in_catalog:
            raise FileExistsError(f"{self._name} exists, and is not a history")
        if latest_commit.number == 0:
            self._table.commits.add(latest_commit, [])
        elif not if_absent:
            raise FileExistsError(f"The history {self._name} exists already")
        if not in_catalog:
            self._define_view("CREATE")

    def versions(self) -> DataFrame:
        return self._shelves().drop("shelf")

    def versions_by_tier(self) -> DataFrame:
        """Return all versions with their `tier` (live or archive) and partition's `archive_month`."""
        is_archived = col("shelf").startswith(_ARCHIVE)
        month = when(is_archived, substr("shelf", lit(len(_ARCHIVE) + 1)).cast("date"))
        tier = when(is_archived, "archive").otherwise("live")
        return (
            self._shelves()
            .withColumns({"tier": tier, "archive_month": month})
            .drop("shelf")
        )

    def current(self) -> DataFrame:
        return temporal.current(self._open_versions(), self._dim)

    def as_of(self, at: str | None) -> DataFrame:
        """Return the versions valid at `at`, skipping data pages of versions that ended earlier."""
        self._require_created()
        return temporal.as_of(
            self._table.scan_since(truncate_to_day(timestamp_lit(at))), self._dim, at
        )

    def append(self, versions: DataFrame) -> None:
        """Append precomputed versions unchanged."""
        self._commit(self._shelved(versions), replacing=lambda _: False)

    def rewrite(self, versions: DataFrame) -> None:
        """Overwrite all versions, for example after a repair or rollback."""
        self._commit(self._shelved(versions), replacing=lambda _: True)

    def apply(self, changes: DataFrame, batch: BatchId = None) -> None:
        """Apply all changes without checking for late arrivals.

        Reapplying changes would create duplicate versions. Pass `batch` to make retries idempotent.
        """
        if not self._holds(batch):
            self._replace_open(
                scd2.apply(self._open_versions(), changes, self._dim), batch
            )

    @removing_steps()
    def merge(
        self, changes: DataFrame, quarantine: str | None = None, batch: BatchId = None
    ) -> None:
        """Apply on-time changes and append late ones to the `quarantine` directory.

        Without a quarantine, a late change raises `LateChangeError` and nothing is applied.
        """
        if self._holds(batch):
            return
        on_time, late = scd2.split_late_changes(
            self._open_versions(), changes, self._dim
        )
        if quarantine is not None:
            quarantines.add(self._dim.once_each(late), quarantine, batch)
        elif not late.isEmpty():
            raise LateChangeError(
                f"{late.count()} changes are late, such as {late.first()}"
            )
        self.apply(on_time, batch)

    def set_now(self, updates: DataFrame) -> str:
        """Upsert `updates` using the same current timestamp for all keys, and return it."""
        now = get_current_timestamp(self._spark)
        self._replace_open(
            scd2.upsert_at(self._open_versions(), updates, self._dim, now)
        )
        return now

    def merge_snapshot(self, snapshot: DataFrame, at: str) -> None:
        self._replace_open(
            scd2.merge_snapshot(self._open_versions(), snapshot, self._dim, at)
        )

    def archive(self, before: str) -> None:
        """Archive closed versions that ended before the cutoff, partitioned by end month."""
        closed_versions = self._shelves(_CLOSED)
        should_archive = col(self._dim.end) < timestamp_lit(before)
        if closed_versions.where(should_archive).isEmpty():
            return
        month = truncate_to_month(self._dim.end).cast("string")
        partition = when(should_archive, concat(lit(_ARCHIVE), month)).otherwise(
            _CLOSED
        )
        # Range partitioning limits the months each task writes. The hash breaks ties on end time.
        repartitioned = closed_versions.repartitionByRange(
            self._dim.end, xxhash64(*self._dim.columns)
        )
        self._commit(
            repartitioned.withColumn("shelf", partition),
            lambda partition: partition == _CLOSED,
        )

    def unlisted(self) -> list[str]:
        """List superseded and uncommitted directories. Expire them only when no writer is active."""
        return self._table.unlisted()

    def _require_created(self) -> None:
        if self._table.commits.latest().number == 0:
            raise FileNotFoundError(f"The history {self._name} has not been created")

    def _shelves(self, partition: str | None = None) -> DataFrame:
        self._require_created()
        parts = self._table.commits.latest().parts
        return self._table.scan(
            [part for part in parts if partition in (None, parse_partition_value(part))]
        )

    def _open_versions(self) -> DataFrame:
        return self._shelves(_OPEN).drop("shelf")

    def _holds(self, batch: BatchId) -> bool:
        return batch is not None and self._table.commits.holds(str(batch))

    def _shelved(self, versions: DataFrame) -> DataFrame:
        return versions.withColumn(
            "shelf", when(self._dim.is_open(), _OPEN).otherwise(_CLOSED)
        )

    def _replace_open(self, versions: DataFrame, batch: BatchId = None) -> None:
        self._commit(
            self._shelved(versions), lambda partition: partition == _OPEN, batch
        )

    def _commit(
        self,
        partitioned_versions: DataFrame,
        replacing: Callable[[str], bool],
        batch: BatchId = None,
    ) -> None:
        self._require_created()
        self._table.append(
            partitioned_versions, replacing, None if batch is None else str(batch)
        )
        self._define_view("ALTER")

    def _define_view(self, ddl_command: str) -> None:
        self._spark.sql(
            f"{ddl_command} VIEW {self._name} AS {self._table.as_sql(self._dim.columns)}"
        )


class OutOfOrderHistory(BatchTable):
    """An SCD Type 2 table that accepts out-of-order and duplicate changes.

    Each record stores a change and the timestamp of the next change known at write time. Further
    changes can only move that timestamp earlier, so a version's actual end is the minimum across
    its records. `schema` lists the change columns, which together must uniquely identify a change.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, dim: Dimension):
        storage_schema = f"{schema}, {scd2.NEXT_CHANGE_COLUMN} TIMESTAMP_NTZ"
        super().__init__(
            spark,
            root,
            storage_schema,
            dated_by=scd2.NEXT_CHANGE_COLUMN,
            keyed_by=dim.keys,
        )
        self._dim = dim
        self._change_columns = self.schema.names[:-1]

    def merge(self, records: DataFrame) -> DataFrame:
        earliest_end = F.min(scd2.NEXT_CHANGE_COLUMN).alias(scd2.NEXT_CHANGE_COLUMN)
        return records.groupBy(self._change_columns).agg(earliest_end)

    def versions(self) -> DataFrame:
        return scd2.with_validity_bounds(self.read(), self._dim)

    @removing_steps()
    def splice(
        self, changes: DataFrame, batch: BatchId, before_commit: PreCommitHook = None
    ) -> None:
        """Merge a batch into the history, writing only new and shortened versions."""
        dim = self._dim
        changes = changes.select(self._change_columns)
        recent_records = self.scan_touched(changes, dim.changed_at)
        affected_records = materialize(
            self.lasting_until(recent_records, changes, dim.changed_at)
        )
        combined_changes = changes.unionByName(
            affected_records.withColumnRenamed(scd2.NEXT_CHANGE_COLUMN, "_stored_end"),
            allowMissingColumns=True,
        )
        linked = scd2.link(scd2.build_change_timeline(combined_changes, dim), dim)
        end = col(scd2.NEXT_CHANGE_COLUMN)
        is_shortened = (end >= col("_earliest")) & ~end.eqNullSafe(col("_stored_end"))
        self.write(
            linked.where(col("_earliest").isNull() | is_shortened), batch, before_commit
        )

    def lasting_until(self, records: DataFrame, rows: DataFrame, at: str) -> DataFrame:
        """For each key in `rows`, return records not ending before its minimum `at` (`_earliest`).

        The result includes every version valid at or after that time, and may include a few others.
        """
        earliest_by_key = rows.groupBy(*self._dim.keys).agg(
            F.min(at).alias("_earliest")
        )
        joined = lookup_join(records, earliest_by_key, self._dim.keys, "inner")
        return joined.where(~holds(col(scd2.NEXT_CHANGE_COLUMN) < col("_earliest")))

    def load(
        self, changes: DataFrame, batch_column: str, before_commit: PreCommitHook = None
    ) -> None:
        """Merge one batch per calendar period in `batch_column`, oldest first.

        Committed batches are skipped, so calling this again resumes an interrupted load.
        """
        for (period,) in sorted(changes.select(batch_column).distinct().collect()):
            if not self.commits.holds(str(period)):
                batch_changes = changes.where(col(batch_column) == period)
                self.splice(batch_changes, str(period), before_commit)
