"""Replay a log of insert, get-or-create, delete and select requests with sequential semantics.

No request needs the full table state. A key exists if and only if its latest mutation was a valid
insert or get-or-create, since a get-or-create leaves a row whether or not it inserts one. The
sequential replay can therefore be expressed as window functions over each key's requests.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from chronoshelf.functions.keys import all_not_null, holds
from chronoshelf.operators.mutations import delete_by_key
from chronoshelf.operators.skew import lookup_join, prefilter_by_keys
from chronoshelf.operators.timeline import (
    WindowMeasure,
    Timeline,
    first_after,
    last_before,
    max_per_key,
    sum_before,
)

INSERT = "insert"
GET_OR_CREATE = "get_or_create"
DELETE = "delete"
SELECT = "select"


def is_op(*ops: str) -> Column:
    return col("op").isin(*ops)


def _is_valid_insert() -> Column:
    return is_op(INSERT, GET_OR_CREATE) & ~col("refused")


def is_mutation() -> Column:
    return _is_valid_insert() | is_op(DELETE)


@dataclass(frozen=True)
class RequestLog:
    """Column names for a table and its request log.

    A request has `op`, the table's columns, and a `refused` flag, set when the table would reject
    its values. The `order` columns are never null; requests are deduplicated on the `keys` and
    `order` columns.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]

    def replay(self, table: DataFrame, requests: DataFrame) -> DataFrame:
        """Return the insert, get-or-create and delete requests with outcome flags.

        `created`: the request inserted a row. `failed`: its insert was rejected. `erased`: a later
        request deleted its key.
        """
        requests = requests.where(is_op(INSERT, GET_OR_CREATE, DELETE))
        resolved = self.resolve(self._after(table, requests), drawn_from=[requests])
        return resolved.where(self._is_call()).drop("_stored")

    def resolve(
        self, requests: DataFrame, drawn_from: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Replay requests against an empty table. For `drawn_from`, see `Timeline.of`."""
        timeline = self._timeline(
            requests, drawn_from, _last_delete=max_per_key(self._deletion())
        )
        is_deleted = holds(struct(*self.order) < col("_last_delete"))
        return timeline.rows().select(
            *requests.columns, "created", "failed", is_deleted.alias("erased")
        )

    def final_table(self, table: DataFrame, replayed: DataFrame) -> DataFrame:
        """Return the final table state, given the result of `replay`."""
        retained_rows = delete_by_key(table, replayed.where(is_op(DELETE)), self.keys)
        return retained_rows.unionByName(
            replayed.where("created AND NOT erased").select(table.columns)
        )

    def outcomes(self, table: DataFrame, requests: DataFrame) -> DataFrame:
        """Return each request with its `outcome` and `rows_before`, its key's prior row count."""
        insert_count = when(
            is_op(INSERT) & _is_valid_insert(), coalesce("_stored", lit(1))
        )
        # A key's row count is its cumulative insert count minus an offset. A delete resets the
        # offset so the count is 0; a get-or-create that inserts a row resets it so the count is 1.
        offset = when(is_op(DELETE), col("_inserted")).when(
            is_op(GET_OR_CREATE) & col("created"), col("_inserted") - 1
        )
        row_count = col("_inserted") - coalesce("_offset", lit(0))
        outcome = (
            when(col("created"), "created")
            .when(col("failed"), "failed")
            .when(~is_op(GET_OR_CREATE, DELETE, SELECT), "ignored")
            .when(~col("_present"), "missing")
            .when(is_op(DELETE), "deleted")
            .otherwise("found")
        )
        rows_before = when(all_not_null(self.keys), row_count).otherwise(0)
        return (
            self._timeline(
                self._after(table, requests),
                [requests],
                _inserted=sum_before(insert_count),
            )
            .annotate(_offset=last_before(offset))
            .rows()
            .where(self._is_call())
            .select(
                *requests.columns,
                outcome.alias("outcome"),
                rows_before.alias("rows_before")
            )
        )

    def row_history(self, table: DataFrame, requests: DataFrame) -> DataFrame:
        """Return every row the table has contained, including deleted rows.

        `created_by` and `deleted_by` are structs of the `order` columns of the requests that
        inserted and deleted the row. They are null for pre-existing and live rows, respectively.
        """
        requests = requests.where(is_mutation())
        next_delete = first_after(self._deletion())
        inserted_rows = (
            self._timeline(
                self._after(table, requests), [requests], deleted_by=next_delete
            )
            .rows()
            .where(self._is_call() & col("created"))
            .select(
                *table.columns, struct(*self.order).alias("created_by"), "deleted_by"
            )
        )
        first_deletes = (
            requests.where(is_op(DELETE))
            .groupBy(*self.keys)
            .agg(F.min(self._deletion()).alias("deleted_by"))
        )
        existing_rows = lookup_join(table, first_deletes, self.keys, "left")
        return inserted_rows.unionByName(existing_rows, allowMissingColumns=True)

    def _deletion(self) -> Column:
        return when(is_op(DELETE) & all_not_null(self.keys), struct(*self.order))

    def _after(self, table: DataFrame, requests: DataFrame) -> DataFrame:
        """Seed the log with a synthetic insert per existing key; `_stored` is its row count."""
        seed_inserts = (
            prefilter_by_keys(table.where(all_not_null(self.keys)), requests, self.keys)
            .groupBy(*self.keys)
            .agg(count("*").alias("_stored"))
            .withColumns({"op": lit(INSERT), "refused": lit(False)})
        )
        return requests.unionByName(seed_inserts, allowMissingColumns=True)

    @staticmethod
    def _is_call() -> Column:
        return col("_stored").isNull()

    def _timeline(
        self,
        requests: DataFrame,
        drawn_from: Sequence[DataFrame],
        **measures: WindowMeasure
    ) -> Timeline:
        key_exists_after = when(
            is_mutation() & all_not_null(self.keys), _is_valid_insert()
        )
        attempts_insert = is_op(INSERT) | (is_op(GET_OR_CREATE) & ~col("_present"))
        # Synthetic inserts for existing rows have null order columns and sort first.
        order_by = [col(self.order[0]).isNotNull(), *self.order]
        return (
            Timeline.of(
                requests, self.keys, order_by, drop_copies=True, drawn_from=drawn_from
            )
            .annotate(_present=last_before(key_exists_after), **measures)
            .with_columns(_present=holds(col("_present")))
            .with_columns(
                created=attempts_insert & ~col("refused"),
                failed=attempts_insert & col("refused"),
            )
        )
