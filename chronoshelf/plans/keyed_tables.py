"""Jobs on the keyed table `(id, val)`, which allows duplicate and null ids."""

import logging
from importlib import resources

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chronoshelf import keyed
from chronoshelf.keyed import REQUESTS, TEXT_LOAD_TYPES
from chronoshelf.operators import conform, mutations
from chronoshelf.operators.request_log import (
    DELETE,
    GET_OR_CREATE,
    INSERT,
    SELECT,
    is_op,
)
from chronoshelf.schemas import KEYED_TABLE_SCHEMA
from chronoshelf.sources import inputs, sql_scripts, tables
from chronoshelf.sources.inputs import load
from chronoshelf.workspace import Workspace

_log = logging.getLogger(__name__)


def _load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.validate_requests(load(spark, data_dir, "kv_requests"))


def _load_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "sheet_rows").toDF("row_id", "id", "val")


def table_create_and_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the table, verify that repeating creation is safe, and apply inserts."""
    workspace = Workspace(spark)
    table_name = workspace.table("kv")
    tables.create(spark, table_name, KEYED_TABLE_SCHEMA)
    tables.append(table_name, load(spark, data_dir, "kv_rows"))
    try:
        tables.create(spark, table_name, KEYED_TABLE_SCHEMA)
    except AnalysisException as exc:
        _log.info("Strict creation was refused: %s", exc.getCondition())
    else:
        raise RuntimeError(f"Strict creation did not notice that {table_name} exists")
    tables.create(spark, table_name, "other DOUBLE", if_absent=True)

    inserts_df = (
        _load_validated_requests(spark, data_dir)
        .where(is_op(INSERT))
        .select("seq", "id", "val", "refused")
    )
    workspace.store("refused", inserts_df.where("refused").distinct())
    tables.append(
        table_name, inserts_df.where("NOT refused").distinct().select("id", "val")
    )
    return tables.scan(spark, table_name)


def scripted_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table through a staging table by running one multi-statement SQL script."""
    workspace = Workspace(spark)
    table_names = {
        role: workspace.table(role) for role in ("source", "staging", "target")
    }
    source_path = inputs.get_input_path(data_dir, "kv_rows")
    tables.create(
        spark, table_names["source"], KEYED_TABLE_SCHEMA, location=source_path
    )
    script = (resources.files(__package__) / "scripts" / "staged_copy.sql").read_text(
        "utf-8"
    )
    sql_scripts.run(spark, script, **table_names)
    return tables.scan(spark, table_names["target"])


def keyed_table_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full log of insert, get-or-create and delete requests in order."""
    workspace = Workspace(spark)
    table_name = workspace.table("kv")
    tables.create(
        spark,
        table_name,
        KEYED_TABLE_SCHEMA,
        location=inputs.get_input_path(data_dir, "kv_rows"),
    )
    requests_df = load(spark, data_dir, "kv_requests")
    return keyed.run_requests(
        table_name, requests_df, workspace.folder("failed_appends")
    )


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's outcome and the row count for its id just before it ran."""
    outcomes_df = REQUESTS.outcomes(
        load(spark, data_dir, "kv_rows"), _load_validated_requests(spark, data_dir)
    )
    return outcomes_df.select("seq", "outcome", "rows_before")


def keyed_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit trail of every row, with the requests that created and deleted it."""
    history_df = REQUESTS.row_history(
        load(spark, data_dir, "kv_rows"), _load_validated_requests(spark, data_dir)
    )
    audit_df = history_df.selectExpr(
        "id",
        "val",
        "created_by.seq AS created_seq",
        "created_by.requested_at AS created_at",
        "deleted_by.seq AS deleted_seq",
        "deleted_by.requested_at AS deleted_at",
    )
    return tables.replace(Workspace(spark).table("kv_audit"), audit_df)


def get_or_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each requested id that is missing, using the value of its first valid request."""
    requests_df = _load_validated_requests(spark, data_dir).where(
        is_op(GET_OR_CREATE) & ~col("refused")
    )
    existing_df = load(spark, data_dir, "kv_rows")
    merged_df = mutations.get_or_create(
        existing_df, requests_df, ["id"], REQUESTS.order
    )
    table_name = Workspace(spark).table("kv")
    return tables.replace(
        table_name, merged_df.selectExpr("id", "val", "seq AS created_seq")
    )


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete every row whose id matches a delete request."""
    deletes_df = _load_validated_requests(spark, data_dir).where(is_op(DELETE))
    remaining_df = mutations.delete_by_key(
        load(spark, data_dir, "kv_rows"), deletes_df, ["id"]
    )
    return tables.replace(Workspace(spark).table("kv"), remaining_df)


def lookup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at most one matching row for each select request."""
    selects_df = (
        _load_validated_requests(spark, data_dir)
        .where(is_op(SELECT))
        .select("seq", "id")
        .distinct()
    )
    return mutations.lookup_first(load(spark, data_dir, "kv_rows"), selects_df, ["id"])


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast spreadsheet rows to the table's types and report each value that would fail a load.

    For a strict load that writes nothing if any value fails, use `tables.cast_and_append`.
    """
    conformed_df = conform.conform(_load_sheet_rows(spark, data_dir), TEXT_LOAD_TYPES)
    return conformed_df.withColumn("id", col("id").cast("long"))


def sheet_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last valid spreadsheet row per id and quarantine invalid rows."""
    workspace = Workspace(spark)
    valid_df, invalid_df = conform.split(
        _load_sheet_rows(spark, data_dir), TEXT_LOAD_TYPES
    )
    workspace.store("quarantine", invalid_df)
    merged_df = mutations.upsert(
        load(spark, data_dir, "kv_rows"), valid_df, ["id"], ["row_id"]
    )
    return tables.replace(workspace.table("kv"), merged_df)


def sheet_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `(id, val)` pairs whose counts differ between the table and the spreadsheet."""
    valid_df, _ = conform.split(_load_sheet_rows(spark, data_dir), TEXT_LOAD_TYPES)
    return mutations.reconcile(
        table=load(spark, data_dir, "kv_rows"), sheet=valid_df.drop("row_id")
    )


def keyed_table_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by id, keeping the most frequent value; quarantine rows with a null id."""
    workspace = Workspace(spark)
    existing_df = load(spark, data_dir, "kv_rows")
    workspace.store("quarantine", existing_df.where("id IS NULL"))
    deduplicated_df = mutations.keep_most_frequent(
        existing_df.where("id IS NOT NULL"), ["id"], "val"
    )
    return tables.replace(workspace.table("kv"), deduplicated_df)
