"""Jobs for initial and incremental loads of SCD2 history tables."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chronoshelf import prices
from chronoshelf.analytics import catalog
from chronoshelf.functions.instants import (
    truncate_to_month,
    get_current_timestamp,
    seconds_interval,
)
from chronoshelf.operators import scd2, temporal
from chronoshelf.operators.dimension import Dimension
from chronoshelf.prices import PRICE_DIMENSION, format_price_bounds
from chronoshelf.restart import interrupt_and_resume
from chronoshelf.schemas import CATALOG_CSV_SCHEMA
from chronoshelf.sources import csv_files, deliveries, tables
from chronoshelf.sources.history_tables import OutOfOrderHistory
from chronoshelf.sources.inputs import load
from chronoshelf.workspace import Workspace

_CATALOG_DIMENSION = Dimension(
    keys=("id",),
    attributes=("category_id", "title", "price"),
    changed_at="delivered_at",
    tiebreak=("file_id", "record_no"),
    redelivered=False,
)


def _load_catalog_records(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> DataFrame:
    """Load valid records from the delivered CSV files, with their source file and arrival time."""
    catalog_files = load(spark, data_dir, "catalog_files")
    inbox = deliveries.unpack_catalogs(catalog_files, workspace.folder("inbox"))
    records = csv_files.read(
        spark, inbox, CATALOG_CSV_SCHEMA, workspace.folder("quarantine")
    )
    return deliveries.with_arrival(records)


def price_history_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price history from the full change log, one version per change."""
    table = prices.get_or_create_price_table(
        spark, Workspace(spark).table("price_history")
    )
    table.append(
        scd2.build_history(load(spark, data_dir, "price_changes"), PRICE_DIMENSION)
    )
    return format_price_bounds(table.versions())


def price_history_changed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price history, skipping updates that leave the price unchanged."""
    versions = scd2.build_history(
        load(spark, data_dir, "price_changes"), PRICE_DIMENSION, changed_only=True
    )
    table_name = Workspace(spark).table("price_history")
    return format_price_bounds(
        tables.replace(table_name, versions.select("seq", *PRICE_DIMENSION.columns))
    )


def price_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the stored history, quarantining late-arriving changes."""
    workspace = Workspace(spark)
    table = prices.get_or_create_price_table(spark, workspace.table("price_history"))
    table.append(load(spark, data_dir, "price_history"))
    table.merge(
        load(spark, data_dir, "price_changes"), workspace.folder("late_changes")
    )
    return format_price_bounds(table.versions())


def late_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the late-arriving changes that a merge would quarantine, for review before backfill."""
    history = load(spark, data_dir, "price_history")
    _, late_changes = scd2.split_late_changes(
        history, load(spark, data_dir, "price_changes"), PRICE_DIMENSION
    )
    return PRICE_DIMENSION.once_each(late_changes)


def price_dimension_run(
    spark: SparkSession, data_dir: str, at: str = "2024-11-07 18:10:48"
) -> DataFrame:
    """Apply each price update at its arrival time; report history, as-of and current prices."""
    table_name = Workspace(spark).table("price_history")
    prices.get_or_create_price_table(spark, table_name).append(
        load(spark, data_dir, "price_history")
    )
    return prices.run_price_job(table_name, load(spark, data_dir, "price_changes"), at)


def price_history_batch_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history in batches by arrival month, interrupting one batch and then resuming."""
    workspace = Workspace(spark)
    changes = load(spark, data_dir, "price_changes")
    changes = changes.withColumn("batch_month", truncate_to_month("received_at"))
    monthly_batches = workspace.store(
        "arrivals", changes.drop("received_at"), partition_by="batch_month"
    )
    schema = f"{prices.CHANGE_SCHEMA}, batch_month DATE"

    def open_history() -> OutOfOrderHistory:
        return OutOfOrderHistory(
            spark, workspace.folder("history"), schema, PRICE_DIMENSION
        )

    interrupt_and_resume(
        lambda interrupt: open_history().load(monthly_batches, "batch_month", interrupt)
    )
    return format_price_bounds(
        open_history().versions().select("seq", *PRICE_DIMENSION.columns, "batch_month")
    )


def price_history_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving changes into the history at their effective times."""
    history = load(spark, data_dir, "price_history")
    _, late_changes = scd2.split_late_changes(
        history, load(spark, data_dir, "price_changes"), PRICE_DIMENSION
    )
    table_name = Workspace(spark).table("price_history")
    return format_price_bounds(
        tables.replace(
            table_name, scd2.backfill(history, late_changes, PRICE_DIMENSION)
        )
    )


def clock_stamped_price_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all catalog prices, using a single current timestamp to close and open versions."""
    catalog_prices = catalog.get_max_prices(load(spark, data_dir, "products"))
    history = load(spark, data_dir, "price_history")
    versions = scd2.upsert_at(
        history, catalog_prices, PRICE_DIMENSION, get_current_timestamp(spark)
    )
    return format_price_bounds(
        tables.replace(Workspace(spark).table("price_history"), versions)
    )


def catalog_snapshot_merge(
    spark: SparkSession, data_dir: str, at: str = "2024-12-01 00:00:00"
) -> DataFrame:
    """Merge a full catalog snapshot: update prices, insert new products and expire missing ones."""
    snapshot = catalog.get_max_prices(load(spark, data_dir, "products"))
    versions = scd2.merge_snapshot(
        load(spark, data_dir, "price_history"), snapshot, PRICE_DIMENSION, at
    )
    return format_price_bounds(
        tables.replace(Workspace(spark).table("price_history"), versions)
    )


def catalog_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build category, title and price history per product ID from the delivered CSV files."""
    workspace = Workspace(spark)
    changes = _load_catalog_records(spark, data_dir, workspace).where(
        _CATALOG_DIMENSION.has_key()
    )
    versions = scd2.build_history(
        changes, _CATALOG_DIMENSION, changed_only=True, numbered=True
    ).select(
        col("id").cast("long"),
        "version_no",
        col("category_id").cast("long"),
        "title",
        "price",
        "start_dt",
        "end_dt",
    )
    return format_price_bounds(
        tables.replace(workspace.table("product_history"), versions)
    )


def price_catalog_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each selling price to the list price and category valid during the same interval."""
    workspace = Workspace(spark)
    records = _load_catalog_records(spark, data_dir, workspace).withColumnRenamed(
        "title", "name"
    )
    name_keyed_dim = replace(
        _CATALOG_DIMENSION, keys=("name",), attributes=("category_id", "price")
    )
    price_history = scd2.build_history(
        load(spark, data_dir, "price_changes"), PRICE_DIMENSION
    ).select("seq", *PRICE_DIMENSION.columns)
    catalog_history = scd2.build_history(records, name_keyed_dim).select(
        "file_id", *name_keyed_dim.columns
    )
    timeline = temporal.join_histories(
        price_history, catalog_history, PRICE_DIMENSION
    ).select(
        "name",
        "left.seq",
        "left.price",
        "right.file_id",
        col("right.category_id").cast("long").alias("category_id"),
        col("right.price").alias("list_price"),
        "start_dt",
        "end_dt",
    )
    return format_price_bounds(tables.replace(workspace.table("timeline"), timeline))


def composite_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build discount and tax history per part and supplier, treating each shipment as a change."""
    dim = Dimension(
        keys=("l_partkey", "l_suppkey"),
        attributes=("l_discount", "l_tax"),
        changed_at="l_shipdate",
        tiebreak=("l_orderkey", "l_linenumber", "l_discount", "l_tax"),
        redelivered=False,
    )
    shipments = (
        load(spark, data_dir, "lineitem")
        .where("l_shipdate IS NOT NULL")
        .select(*dim.keys, *dim.tiebreak, col("l_shipdate").cast("timestamp_ntz"))
    )
    return format_price_bounds(scd2.build_history(shipments, dim).select(dim.columns))


def insert_with_defaults(
    spark: SparkSession, data_dir: str, clock: datetime | None = datetime(2025, 6, 1)
) -> DataFrame:
    """Insert versions with both bounds, a start only, or neither; column defaults fill the rest."""
    table_name = Workspace(spark).table("price_history")
    tables.create(spark, table_name, prices.build_columns_ddl(clock))
    start = (col("changed_at") + seconds_interval(1)).alias("start_dt")
    changes = load(spark, data_dir, "price_changes").select(
        "seq", "name", "price", start
    )
    tables.insert(table_name, load(spark, data_dir, "price_history"))
    tables.insert(table_name, changes.distinct().drop("seq"))
    tables.insert(
        table_name,
        load(spark, data_dir, "products").selectExpr("title AS name", "price"),
    )
    return format_price_bounds(tables.scan(spark, table_name))
