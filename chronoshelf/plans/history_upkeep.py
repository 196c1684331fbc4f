"""Jobs that audit, repair and maintain the stored price history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chronoshelf.functions.instants import timestamp_lit, format_timestamp
from chronoshelf.operators import chains, mutations
from chronoshelf.prices import (
    PRICE_DIMENSION,
    format_price_bounds,
    get_or_create_price_table,
)
from chronoshelf.sources import tables
from chronoshelf.sources.inputs import load
from chronoshelf.workspace import Workspace


def _replace_price_history(versions_df: DataFrame) -> DataFrame:
    return tables.replace(
        Workspace(versions_df.sparkSession).table("price_history"), versions_df
    )


def update_where(
    spark: SparkSession,
    data_dir: str,
    unchanged_since: str = "2024-06-01 00:00:00",
    expire_at: str = "2024-12-01 00:00:00",
) -> DataFrame:
    """Expire open versions that started before `unchanged_since`."""
    is_stale = PRICE_DIMENSION.is_open() & (
        col("start_dt") < timestamp_lit(unchanged_since)
    )
    history_df = load(spark, data_dir, "price_history")
    updated_df = mutations.update_where(
        history_df, is_stale, {"end_dt": timestamp_lit(expire_at)}, flag="updated"
    )
    return format_price_bounds(_replace_price_history(updated_df))


def price_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, missing bounds, overlaps, gaps and open versions per product."""
    return chains.audit(load(spark, data_dir, "price_history"), PRICE_DIMENSION)


def price_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the history so a product's versions never overlap; quarantine unrepairable rows."""
    workspace = Workspace(spark)
    history_df = load(spark, data_dir, "price_history")
    workspace.store(
        "quarantine", history_df.where(~chains.is_repairable(PRICE_DIMENSION))
    )
    return format_price_bounds(
        tables.replace(
            workspace.table("price_history"), chains.repair(history_df, PRICE_DIMENSION)
        )
    )


def price_history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history by merging contiguous versions with the same price."""
    return format_price_bounds(
        _replace_price_history(
            chains.compact(load(spark, data_dir, "price_history"), PRICE_DIMENSION)
        )
    )


def price_history_half_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history with half-open intervals, version numbers and a current flag."""
    stored_df = _replace_price_history(
        chains.half_open(load(spark, data_dir, "price_history"), PRICE_DIMENSION)
    )
    return stored_df.withColumns(
        {bound: format_timestamp(bound) for bound in ("valid_from", "valid_to")}
    )


def price_history_rollback(
    spark: SparkSession, data_dir: str, to: str = "2024-11-07 18:10:48"
) -> DataFrame:
    """Roll back the history to its state at the given timestamp."""
    return format_price_bounds(
        _replace_price_history(
            chains.roll_back(
                load(spark, data_dir, "price_history"), PRICE_DIMENSION, to
            )
        )
    )


def price_history_archive(
    spark: SparkSession, data_dir: str, before: str = "2024-07-01 00:00:00"
) -> DataFrame:
    """Archive versions closed before the cutoff to monthly partitions. The rerun is a no-op."""
    table_name = Workspace(spark).table("price_history")
    get_or_create_price_table(spark, table_name).append(
        load(spark, data_dir, "price_history")
    )
    for _ in range(2):
        get_or_create_price_table(spark, table_name).archive(before)
    return format_price_bounds(
        get_or_create_price_table(spark, table_name).versions_by_tier()
    )
