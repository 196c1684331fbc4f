"""Request validation and the update job for the keyed table `(id, val)`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from chronoshelf.functions.coercion import is_too_long, to_varchar
from chronoshelf.operators.request_log import RequestLog
from chronoshelf.schemas import KEYED_TABLE_SCHEMA, MAX_VALUE_LENGTH
from chronoshelf.sources import quarantines, tables
from chronoshelf.workspace import materialize, removing_steps

REQUESTS = RequestLog(keys=("id",), order=("requested_at", "seq"))

# IDs are stored as 64-bit integers, but those loaded from text must fit in 32 bits.
TEXT_LOAD_TYPES = f"id INT, val VARCHAR({MAX_VALUE_LENGTH})"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Coerce `val` to the table's VARCHAR type, or keep it and flag it `refused` if too long."""
    val = col("val")
    coerced = coalesce(to_varchar(val, MAX_VALUE_LENGTH), val)
    return requests.withColumns(
        {"val": coerced, "refused": is_too_long(val, MAX_VALUE_LENGTH)}
    )


@removing_steps()
def run_requests(
    table_name: str, requests: DataFrame, failures_folder: str, batch: str | None = None
) -> DataFrame:
    """Apply a request log to a table, creating it if absent, and return a scan of the new state.

    Failed appends are quarantined in `failures_folder`, once per `batch`.
    """
    spark = requests.sparkSession
    tables.create(spark, table_name, KEYED_TABLE_SCHEMA, if_absent=True)
    table = tables.scan(spark, table_name)
    replayed = materialize(REQUESTS.replay(table, validate_requests(requests)))
    quarantines.add(
        replayed.where("failed").select(requests.columns), failures_folder, batch
    )
    return tables.replace(table_name, REQUESTS.final_table(table, replayed))
