"""Streaming job that maintains the keyed table from a stream of requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from chronoshelf import keyed
from chronoshelf.operators.request_log import INSERT, is_mutation
from chronoshelf.operators.skew import lookup_join
from chronoshelf.sources.batch_table import UpsertTable
from chronoshelf.streaming.job import StreamJob
from chronoshelf.workspace import materialize

_INITIAL_STATE_BATCH_ID = -1


class KeyedTableJob(StreamJob):
    """Maintain the table as if all requests were applied in order, regardless of arrival order.

    The state holds the table's rows, flagged `live`, each with the request that created it. It also
    retains requests that late data could make relevant: each ID's last delete, and any later
    get-or-create requests that found an existing row. Anything before a delete is discarded.
    """

    def __init__(
        self, spark: SparkSession, folder: str, initial: DataFrame | None = None
    ):
        super().__init__(spark, folder)
        request_schema = (
            "requested_at TIMESTAMP_NTZ, seq BIGINT, op STRING, id BIGINT, val STRING"
        )
        state_schema = f"{request_schema}, live BOOLEAN"
        self._state = UpsertTable(
            spark,
            f"{folder}/table",
            state_schema,
            keyed.REQUESTS.order,
            keyed_by=["id"],
        )
        if initial is not None and not self._state.holds_batch(_INITIAL_STATE_BATCH_ID):
            # Store initial rows as inserts with a null timestamp so they sort before all requests.
            request_columns = {
                "requested_at": lit(None),
                "seq": monotonically_increasing_id(),
                "op": lit(INSERT),
                "live": lit(True),
            }
            self._state.upsert(
                initial.withColumns(request_columns), _INITIAL_STATE_BATCH_ID
            )

    def has_applied(self, batch_id: int) -> bool:
        return self._state.holds_batch(batch_id)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        mutations = keyed.validate_requests(batch).where(is_mutation())
        candidates = self._state.scan_touched(mutations)
        affected_ids = mutations.select("id").distinct()
        state_records = materialize(
            lookup_join(candidates, affected_ids, ["id"], "left_semi")
        )
        current_state = self._state.resolve(state_records)
        requests = current_state.unionByName(
            mutations, allowMissingColumns=True
        ).fillna({"refused": False})
        updates = (
            keyed.REQUESTS.resolve(requests, drawn_from=[state_records, mutations])
            .where("erased OR NOT (created <=> live)")
            .withColumns({"live": col("created"), "deleted": col("erased")})
        )
        self._state.upsert(updates, batch_id)

    def result(self) -> DataFrame:
        return self._state.read().where("live").select("id", "val")
