"""Parquet-backed tables with atomic commits.

Plain Parquet tables cannot add and remove files atomically or track which batch was applied. Here,
each write is staged in a new folder that is invisible to readers. A small, numbered commit file
then records the folders that make up the table and the batch that was applied:

    prices/load=<time>-<id>/shelf=open/part-00000.parquet
    prices/_commits/00000002.json    {"batch": 7, "parts": ["load=<time>-<id>/shelf=open", ...]}

A job that stops before writing the commit file leaves the table unchanged. Concurrent writers are
not supported. Nothing is deleted, since readers may still be using an older commit; see
`FolderTable.unlisted`.
"""

import json
import math
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_date
from pyspark.sql.types import StructType

from chronoshelf.functions.instants import truncate_to_day
from chronoshelf.sources.hadoop import Folder

BatchId = int | str | None

_DAY, _KEY = "_day", "_key"
# Small Parquet pages let a lookup of a few keys skip most of a file.
_KEYED_PAGE_ROWS = 1024
# Maximum number of keys listed explicitly in a scan filter; longer filters cost more than they save.
_NAMED_KEYS = 64
# Maximum number of IN predicates those keys are grouped into. One predicate per key generates code
# too large for the JVM to compile, while more than ten keys per predicate makes Parquet fall back
# to skipping only the pages outside their min/max range.
_KEY_TERMS = 8


@dataclass(frozen=True)
class Commit:
    number: int = 0
    batch: BatchId = None
    parts: list[str] = field(default_factory=list)
    named_batches: list[str] = field(default_factory=list)


class CommitLog:
    """A table's log of sequentially numbered commit files."""

    def __init__(self, spark: SparkSession, root: str):
        self._folder = Folder(spark, f"{root}/_commits")
        self._latest = self._read(self._folder.count("*.json"))

    @staticmethod
    def _name(commit_number: int) -> str:
        return f"{commit_number:08d}.json"

    def _read(self, commit_number: int) -> Commit:
        if commit_number == 0:
            return Commit()
        metadata = self._content(commit_number)
        if "named_batches" not in metadata:
            # Backward compatibility: the first release recorded each batch only in its own commit.
            batches = (
                self._content(index + 1)["batch"] for index in range(commit_number)
            )
            metadata["named_batches"] = [
                str(batch) for batch in batches if batch is not None
            ]
        return Commit(commit_number, **metadata)

    def _content(self, commit_number: int) -> dict:
        return json.loads(self._folder.read_text(self._name(commit_number)))

    def latest(self) -> Commit:
        while self._folder.exists(self._name(self._latest.number + 1)):
            self._latest = self._read(self._latest.number + 1)
        return self._latest

    def holds(self, batch: str) -> bool:
        """Return whether a batch with this name has ever been committed."""
        return batch in self.latest().named_batches

    def add(
        self, base_commit: Commit, parts: Sequence[str], batch: BatchId = None
    ) -> None:
        """Write the commit following `base_commit`. Fails if another writer has already done so."""
        named_batches = (
            [*base_commit.named_batches, batch]
            if isinstance(batch, str)
            else base_commit.named_batches
        )
        metadata = {
            "batch": batch,
            "parts": list(parts),
            "named_batches": named_batches,
        }
        self._folder.create_text(
            self._name(base_commit.number + 1), json.dumps(metadata)
        )
        self._latest = Commit(base_commit.number + 1, **metadata)


def parse_partition_value(partition_path: str) -> str:
    return partition_path.rpartition("=")[2]


class FolderTable:
    """A table made up of committed Parquet folders.

    `partition_by` writes each value of that column to separate folders. `dated_by` also stores the
    date of that timestamp column, because Spark pushes date filters down to Parquet but not
    `TIMESTAMP_NTZ` filters. `keyed_by` stores a hash of those columns and clusters each key's rows
    into a few files. Files are sorted by key hash and then by date, so scans for specific keys or
    recent dates read only the relevant pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        *,
        partition_by: str | None = None,
        dated_by: str | None = None,
        keyed_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.commits = CommitLog(spark, root)
        self._root = Folder(spark, root)
        self._stored_schema = f"{schema}, {_DAY} DATE, {_KEY} INT, load STRING"
        self._partition_by = partition_by
        self._dated_by = dated_by
        self._keyed_by = keyed_by

    def scan(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the given folders, defaulting to those in the latest commit."""
        return self._read(parts, lit(True))

    def scan_since(self, start_day: Column) -> DataFrame:
        """Read rows whose date is null or on or after `start_day`."""
        return self._read(None, (col(_DAY) >= start_day) | col(_DAY).isNull())

    def scan_touched(
        self, rows: DataFrame, time_column: str | None = None
    ) -> DataFrame:
        """Read a superset of the stored rows for the keys in `rows`.

        If `time_column` is given, each key is read from its earliest date in that column. Keys with
        the longest lookback are filtered explicitly so that they do not widen the date range for
        the rest. A small set of keys is therefore read selectively, however late its data arrives.
        """
        if not self.commits.latest().parts:
            return self.scan()
        min_day = F.min(
            unix_date(truncate_to_day(time_column)) if time_column else lit(0)
        ).alias("day")
        key_bounds = (
            rows.groupBy(self._key()).agg(min_day).orderBy("day").take(_NAMED_KEYS + 1)
        )

        def build_date_predicate(day: int) -> str:
            return (
                f"({_DAY} >= date_from_unix_date({day}) OR {_DAY} IS NULL)"
                if time_column
                else "true"
            )

        predicates = [f"{_KEY} IS NULL"]
        if len(key_bounds) > _NAMED_KEYS:
            _, cutoff_day = key_bounds[-1]
            key_bounds = [(key, day) for key, day in key_bounds if day < cutoff_day]
            predicates.append(build_date_predicate(cutoff_day))
        for key_group in batched(
            key_bounds, math.ceil(len(key_bounds) / _KEY_TERMS) or 1
        ):
            keys, days = zip(*key_group)
            predicates.append(
                f"{_KEY} IN ({', '.join(map(str, keys))}) AND {build_date_predicate(days[0])}"
            )
        return self._read(None, expr(" OR ".join(predicates)))

    def _key(self) -> Column:
        return F.hash(
            *(col(name).cast(self.schema[name].dataType) for name in self._keyed_by)
        )

    def scan_days(self, days: Sequence[date]) -> DataFrame:
        date_literals = ", ".join(f"DATE '{day}'" for day in days)
        return self._read(None, expr(f"{_DAY} IN ({date_literals or 'NULL'})"))

    def _read(self, parts: Sequence[str] | None, condition: Column) -> DataFrame:
        parts = self.commits.latest().parts if parts is None else parts
        if not parts:
            return self.spark.range(0).to(self.schema).limit(0)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self._root.path
        )
        stored_df = reader.parquet(*(f"{self._root.path}/{part}" for part in parts))
        return stored_df.where(condition).select(self.schema.names)

    def as_sql(self, columns: Sequence[str]) -> str:
        """Build a SQL query that selects the given columns from the latest commit."""
        parts = self.commits.latest().parts
        if not parts:
            column_types = {
                name: self.schema[name].dataType.simpleString() for name in columns
            }
            typed_nulls = ", ".join(
                f"CAST(NULL AS {sql_type}) AS {name}"
                for name, sql_type in column_types.items()
            )
            return f"SELECT {typed_nulls} LIMIT 0"
        partition_columns = (
            ["load", self._partition_by] if self._partition_by else ["load"]
        )
        path_expr = " || '/' || ".join(
            f"'{column}=' || {column}" for column in partition_columns
        )
        return (
            f"SELECT {', '.join(columns)} FROM parquet.`{self._root.path}` "
            f"WHERE {path_expr} IN ({', '.join(map(repr, parts))})"
        )

    def stage(self, rows: DataFrame) -> list[str]:
        """Write rows to new folders, which are invisible to readers until committed."""
        load_dir = f"load={time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"
        rows = rows.select(self.schema.names).to(self.schema)
        sort_columns, options = [], {}
        if self._keyed_by:
            rows = rows.withColumn(_KEY, self._key()).hint("rebalance", _KEY)
            sort_columns = [_KEY]
            options = {"parquet.page.row.count.limit": _KEYED_PAGE_ROWS}
        if self._dated_by:
            rows = rows.withColumn(_DAY, truncate_to_day(self._dated_by))
            sort_columns = [*sort_columns, _DAY]
        if sort_columns:
            rows = rows.sortWithinPartitions(
                *filter(None, [self._partition_by]), *sort_columns
            )
        writer = rows.write.options(**options)
        writer.parquet(f"{self._root.path}/{load_dir}", partitionBy=self._partition_by)
        return self._parts_of(load_dir)

    def append(
        self,
        rows: DataFrame,
        replacing: Callable[[str], bool] = lambda _: False,
        batch: BatchId = None,
    ) -> None:
        """Append rows and drop partitions whose value satisfies `replacing`, in a single commit."""
        base_commit = self.commits.latest()
        retained_parts = [
            part
            for part in base_commit.parts
            if not replacing(parse_partition_value(part))
        ]
        self.commits.add(base_commit, retained_parts + self.stage(rows), batch)

    def unlisted(self) -> list[str]:
        """List superseded and uncommitted folders. Only delete them while no writer is active."""
        active_parts = set(self.commits.latest().parts)
        all_parts = (
            part for load_dir in self._root.names() for part in self._parts_of(load_dir)
        )
        return [
            f"{self._root.path}/{part}"
            for part in all_parts
            if part not in active_parts
        ]

    def _parts_of(self, load_dir: str) -> list[str]:
        if self._partition_by is None:
            return [load_dir]
        return [f"{load_dir}/{name}" for name in self._root.names(load_dir)]
