"""Jobs that query the price history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from chronoshelf import prices
from chronoshelf.analytics import movements
from chronoshelf.functions.instants import parse_timestamp, format_timestamp
from chronoshelf.operators import temporal
from chronoshelf.prices import PRICE_DIMENSION, format_price_bounds
from chronoshelf.schemas import PRICE_HISTORY_SCHEMA
from chronoshelf.sources import inputs, tables
from chronoshelf.sources.inputs import load
from chronoshelf.workspace import Workspace


def price_history_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all versions by table name, with validity bounds formatted as strings."""
    table_name = Workspace(spark).table("price_history")
    tables.create(
        spark,
        table_name,
        PRICE_HISTORY_SCHEMA,
        location=inputs.get_input_path(data_dir, "price_history"),
    )
    return format_price_bounds(tables.scan(spark, table_name))


def prices_as_of(
    spark: SparkSession, data_dir: str, at: str = "2024-11-07 18:10:48"
) -> DataFrame:
    """Return the name and price of each version valid at the given timestamp."""
    return temporal.as_of(load(spark, data_dir, "price_history"), PRICE_DIMENSION, at)


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and price of each open version."""
    return temporal.current(load(spark, data_dir, "price_history"), PRICE_DIMENSION)


def timestamp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize user-entered timestamps to the standard format and flag invalid ones."""
    parsed_df = load(spark, data_dir, "price_lookups").withColumn(
        "at", parse_timestamp("at_text")
    )
    return parsed_df.select(
        "lookup_id",
        col("at").isNotNull().alias("is_valid"),
        format_timestamp("at").alias("instant_text"),
    )


def price_lookups_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each point-in-time lookup to a price or a failure status."""
    lookups_df = load(spark, data_dir, "price_lookups")
    history_df = load(spark, data_dir, "price_history")
    return prices.resolve_price_lookups(lookups_df, history_df)


def month_end_price_lists(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Write a year's month-end price snapshots, partitioned by month."""
    snapshots = prices.MonthEndSnapshots(spark, Workspace(spark).folder("price_lists"))
    snapshots.refresh(
        load(spark, data_dir, "price_history"), date(year, 1, 1), date(year, 12, 1)
    )
    return snapshots.scan()


def price_diff_between_instants(
    spark: SparkSession,
    data_dir: str,
    before: str = "2024-06-30 23:59:59",
    after: str = "2024-11-07 18:10:48",
) -> DataFrame:
    """Return the products added, removed or repriced between two timestamps."""
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("repriced")
    )
    diff_df = temporal.diff_snapshots(
        load(spark, data_dir, "price_history"), PRICE_DIMENSION, before, after
    )
    return diff_df.select(
        "name",
        change_kind.alias("change_kind"),
        old["price"].alias("old_price"),
        new["price"].alias("new_price"),
    )


def prices_as_known(
    spark: SparkSession, data_dir: str, at: str = "2025-03-01 00:00:00"
) -> DataFrame:
    """Compare prices as known at a timestamp with prices corrected for late-arriving changes."""
    return movements.get_bitemporal_prices(load(spark, data_dir, "price_changes"), at)
