"""Dimension definition, tables and update job for the price history."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from chronoshelf.functions.instants import OPEN_END_TIMESTAMP, parse_timestamp
from chronoshelf.operators import temporal
from chronoshelf.operators.dimension import Dimension
from chronoshelf.schemas import PRICE_HISTORY_SCHEMA
from chronoshelf.sources.database import Database
from chronoshelf.sources.database_history import DatabaseHistory
from chronoshelf.sources.folder_table import FolderTable
from chronoshelf.sources.history_tables import HistoryTable
from chronoshelf.workspace import materialize

PRICE_DIMENSION = Dimension(keys=("name",), attributes=("price",))

CHANGE_SCHEMA = "seq BIGINT, name STRING, price INT, changed_at TIMESTAMP_NTZ"


def get_or_create_price_table(spark: SparkSession, table_name: str) -> HistoryTable:
    """Return the price history table, creating an empty one if it does not exist."""
    table = HistoryTable(spark, table_name, PRICE_HISTORY_SCHEMA, PRICE_DIMENSION)
    table.create(if_absent=True)
    return table


def get_or_create_database_price_table(
    spark: SparkSession, table_name: str
) -> DatabaseHistory:
    """Return the price history table in the configured database, creating it if needed."""
    table = DatabaseHistory(
        Database.configured(spark), table_name, PRICE_HISTORY_SCHEMA, PRICE_DIMENSION
    )
    table.create()
    return table


def build_columns_ddl(default_start: datetime | None = None) -> str:
    """Build column DDL for a catalog table whose versions start now and are open by default.

    Pass `default_start` instead of using the current time to make a load deterministic.
    """
    start_expr = (
        "localtimestamp()"
        if default_start is None
        else f"TIMESTAMP_NTZ '{default_start}'"
    )
    return (
        f"name STRING, price INT, start_dt TIMESTAMP_NTZ DEFAULT {start_expr}, "
        f"end_dt TIMESTAMP_NTZ DEFAULT TIMESTAMP_NTZ '{OPEN_END_TIMESTAMP}'"
    )


def format_price_bounds(versions_df: DataFrame) -> DataFrame:
    return temporal.format_bounds(versions_df, PRICE_DIMENSION)


def run_price_job(table_name: str, changes_df: DataFrame, at: str) -> DataFrame:
    """Apply changes to a price history, effective at `received_at`, and return three reports.

    Each reads the updated table and is labeled in the `report` column: `history` has every
    version, `as_of` the prices valid at timestamp `at`, and `current` the open versions.
    """
    table = get_or_create_price_table(changes_df.sparkSession, table_name)
    table.apply(changes_df.withColumn("changed_at", col("received_at")))
    reports = {
        "history": format_price_bounds(table.versions()),
        "as_of": table.as_of(at),
        "current": table.current(),
    }
    labeled_dfs = [
        df.select(lit(name).alias("report"), "*") for name, df in reports.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )


def resolve_price_lookups(lookups_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the `status` and `price` for each lookup (`lookup_id`, `name`, `at_text`).

    A lookup yields one `priced` row per version valid at its timestamp. An unmatched lookup
    yields a single row: `bad_instant` if the timestamp cannot be parsed, otherwise `no_version`.
    """
    parsed_df = lookups_df.select(
        "lookup_id", "name", parse_timestamp("at_text").alias("at")
    )
    matched_df = temporal.point_in_time_join(
        parsed_df, "at", history_df, PRICE_DIMENSION
    )
    priced_df = materialize(
        matched_df.select("lookup_id", lit("priced").alias("status"), "price")
    )
    unmatched_status = when(col("at").isNull(), "bad_instant").otherwise("no_version")
    unmatched_df = parsed_df.join(
        priced_df.select("lookup_id").distinct(), "lookup_id", "left_anti"
    )
    return priced_df.union(
        unmatched_df.select("lookup_id", unmatched_status, lit(None))
    )


class MonthEndSnapshots(FolderTable):
    """Price snapshots partitioned by month end, so each can be read or rebuilt independently."""

    def __init__(self, spark: SparkSession, root: str):
        schema = "month_end DATE, name STRING, price INT"
        super().__init__(spark, root, schema, partition_by="month_end")

    def refresh(
        self, history_df: DataFrame, first_month: date, last_month: date
    ) -> None:
        """Overwrite only the partitions from `first_month` to `last_month`, inclusive."""
        self.append(
            temporal.get_month_end_snapshots(
                history_df, PRICE_DIMENSION, first_month, last_month
            ),
            replacing=lambda month_end: f"{first_month:%Y-%m}"
            <= month_end[:7]
            <= f"{last_month:%Y-%m}",
        )
