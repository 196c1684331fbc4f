"""Tables that are updated incrementally, applying each batch exactly once.

A batch writes only new or changed records, so its cost does not grow with the table. Records with
the same key are merged on read. Tiered compaction limits the folder count: every 8th batch is
compacted with the previous seven, every 64th also with the previous seven compactions, and so on.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chronoshelf.operators.mutations import last_per_key
from chronoshelf.restart import PreCommitHook
from chronoshelf.sources.folder_table import BatchId, FolderTable

_COMPACTION_FAN_IN = 8


def _get_load_id(part: str) -> str:
    return part.partition("/")[0]


def _count_loads_to_compact(commit_number: int) -> int:
    count = 0
    while commit_number % _COMPACTION_FAN_IN == 0:
        commit_number //= _COMPACTION_FAN_IN
        count += _COMPACTION_FAN_IN - 1
    return count


class BatchTable(FolderTable):
    """A table appended to in batches. Subclasses define how records with the same key merge."""

    def merge(self, records_df: DataFrame) -> DataFrame:
        """Reduce records to an equivalent set. Overrides must be associative."""
        return records_df

    def read(self) -> DataFrame:
        return self.merge(self.scan())

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch was committed. Spark may replay it after a restart."""
        latest_batch_id = self.commits.latest().batch
        return latest_batch_id is not None and batch_id <= latest_batch_id

    def write(
        self,
        records_df: DataFrame,
        batch_id: BatchId,
        before_commit: PreCommitHook = None,
    ) -> None:
        """Stage and commit a batch's records. If `before_commit` raises, readers never see them."""
        base_commit = self.commits.latest()
        load_ids = list(dict.fromkeys(map(_get_load_id, base_commit.parts)))
        loads_to_compact = load_ids[::-1][
            : _count_loads_to_compact(base_commit.number + 1)
        ]
        parts_to_compact = [
            part for part in base_commit.parts if _get_load_id(part) in loads_to_compact
        ]
        records_df = records_df.select(self.schema.names)
        if parts_to_compact:
            records_df = self.merge(self.scan(parts_to_compact).unionByName(records_df))
        staged_parts = self.stage(records_df)
        if before_commit:
            before_commit()
        self.commits.add(
            base_commit,
            [p for p in base_commit.parts if p not in parts_to_compact] + staged_parts,
            batch_id,
        )


class LatestRecordTable(BatchTable):
    """A table that keeps the latest row per key by `order`, across all batches."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        dated_by: str | None = None,
        keyed_by: Sequence[str] = (),
    ):
        super().__init__(spark, root, schema, dated_by=dated_by, keyed_by=keyed_by)
        self._keys, self._order = keys, order

    def merge(self, records_df: DataFrame) -> DataFrame:
        return last_per_key(records_df, self._keys, self._order)

    def offer(self, rows: DataFrame, batch_id: BatchId) -> None:
        """Upsert the batch's latest row per key. A newer existing row takes precedence."""
        self.write(self.merge(rows.select(self.schema.names)), batch_id)


class UpsertTable(LatestRecordTable):
    """A last-write-wins table. A record with `deleted` set to true is a tombstone for its key."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        *,
        dated_by: str | None = None,
        keyed_by: Sequence[str] = (),
    ):
        storage_schema = f"{schema}, deleted BOOLEAN, commit_no BIGINT"
        layout_options = {"dated_by": dated_by, "keyed_by": keyed_by}
        super().__init__(
            spark, root, storage_schema, keys, ["commit_no"], **layout_options
        )

    def resolve(self, records_df: DataFrame) -> DataFrame:
        """Merge records and drop tombstones. Filter `scan()` first to avoid merging other keys."""
        return self.merge(records_df).where("NOT deleted").drop("deleted", "commit_no")

    def read(self) -> DataFrame:
        return self.resolve(self.scan())

    def upsert(self, rows: DataFrame, batch_id: BatchId) -> None:
        if "deleted" not in rows.columns:
            rows = rows.withColumn("deleted", lit(False))
        commit_number = lit(self.commits.latest().number + 1).cast("long")
        self.write(rows.withColumn("commit_no", commit_number), batch_id)
