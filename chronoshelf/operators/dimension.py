"""Column configuration for a type 2 slowly changing dimension (SCD2)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from chronoshelf.functions.instants import OPEN_END_TIMESTAMP, timestamp_lit
from chronoshelf.functions.keys import all_not_null, holds


@dataclass(frozen=True)
class Dimension:
    """Column names for an SCD2 history table and its source change log.

    The history has one row per version: `keys`, `attributes` and the inclusive bounds `start` and
    `end`. A change at T closes its key's open versions at T and opens a new one at T + 1 second.
    No version is valid within that second, and two changes less than a second apart produce a
    version that starts after it ends. A key containing a null never matches and is never closed.

    A change record has the keys, the attributes and `changed_at`; `tiebreak` orders changes with
    the same timestamp. If `redelivered` is set (at-least-once delivery), changes with the same key,
    timestamp and tiebreak are duplicates of one event and are applied once.
    """

    keys: tuple[str, ...]
    attributes: tuple[str, ...]
    changed_at: str = "changed_at"
    tiebreak: tuple[str, ...] = ("seq",)
    redelivered: bool = True
    start: str = "start_dt"
    end: str = "end_dt"

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *self.attributes, self.start, self.end]

    @property
    def change_order(self) -> list[str]:
        return [self.changed_at, *self.tiebreak]

    @property
    def version_order(self) -> list[str]:
        return [self.start, self.end, *self.attributes]

    def once_each(self, changes: DataFrame) -> DataFrame:
        return changes.distinct() if self.redelivered else changes

    def has_key(self) -> Column:
        return all_not_null(self.keys)

    def has_bounds(self) -> Column:
        return all_not_null([self.start, self.end])

    def is_open(self) -> Column:
        return col(self.end).eqNullSafe(timestamp_lit(OPEN_END_TIMESTAMP))

    def is_inverted(self) -> Column:
        return holds(col(self.start) > col(self.end))

    def is_valid_at(self, at: Column) -> Column:
        return at.between(col(self.start), col(self.end))
