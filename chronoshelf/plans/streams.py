"""Streaming jobs that replay the input tables in arrival order, with a restart between batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chronoshelf.analytics import catalog
from chronoshelf.prices import format_price_bounds
from chronoshelf.sources import csv_files, deliveries, workbooks
from chronoshelf.sources.inputs import load
from chronoshelf.streaming import ingest, keyed, monitoring, prices
from chronoshelf.streaming.job import StreamJob
from chronoshelf.streaming.replay import ParquetFeed, FileFeed, replay
from chronoshelf.workspace import Workspace, materialize


def _replay_price_changes(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[[SparkSession, str], StreamJob],
) -> DataFrame:
    workspace = Workspace(spark)
    change_feed = ParquetFeed(
        load(spark, data_dir, "price_changes"), "received_at", workspace.folder("inbox")
    )
    return replay(partial(job_factory, spark, workspace.folder("state")), change_feed)


def stream_change_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the change stream into daily partitions, writing each change exactly once."""
    return _replay_price_changes(spark, data_dir, ingest.ChangeLandingJob)


def stream_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the price history from the stream, correcting it for late-arriving changes."""
    return format_price_bounds(
        _replay_price_changes(spark, data_dir, prices.PriceHistoryJob)
    )


def stream_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each product's latest price from the stream."""
    return _replay_price_changes(spark, data_dir, prices.CurrentPricesJob)


def stream_hourly_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact hourly counts of changes and repriced products from the stream."""
    return _replay_price_changes(spark, data_dir, monitoring.HourlyCountsJob)


def stream_repricing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream by product to detect bursts of repricing."""
    return _replay_price_changes(spark, data_dir, monitoring.RepricingSessionsJob)


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a streamed price is at least double or at most half the list price."""
    list_prices_df = materialize(
        catalog.get_list_prices(load(spark, data_dir, "products"))
    )
    return _replay_price_changes(
        spark,
        data_dir,
        partial(monitoring.PriceJumpAlertsJob, list_prices=list_prices_df),
    )


def stream_lookup_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve a stream of price lookups against the change stream, as of each request time."""
    workspace = Workspace(spark)
    return replay(
        partial(prices.PriceLookupJob, spark, workspace.folder("state")),
        ParquetFeed(
            load(spark, data_dir, "price_lookups"),
            "asked_at",
            workspace.folder("lookups"),
        ),
        ParquetFeed(
            load(spark, data_dir, "price_changes"),
            "received_at",
            workspace.folder("changes"),
        ),
        combine=prices.PriceLookupJob.combine,
    )


def stream_keyed_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the keyed table from the request stream."""
    workspace = Workspace(spark)
    initial_df = load(spark, data_dir, "kv_rows")
    request_feed = ParquetFeed(
        load(spark, data_dir, "kv_requests"), "requested_at", workspace.folder("inbox")
    )
    return replay(
        partial(keyed.KeyedTableJob, spark, workspace.folder("state"), initial_df),
        request_feed,
    )


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a folder for workbooks and append each valid one to a table exactly once."""
    workspace = Workspace(spark)
    file_feed = FileFeed(
        load(spark, data_dir, "workbook_files"),
        "delivered_at",
        workspace.folder("inbox"),
        deliveries.unpack_workbooks,
        workbooks.PATTERN,
    )
    job_factory = partial(
        ingest.WorkbookIngestJob, spark, workspace.folder("state"), file_feed.inbox
    )
    return deliveries.with_file_id(replay(job_factory, file_feed))


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest catalog record per product id as CSV files arrive."""
    workspace = Workspace(spark)
    file_feed = FileFeed(
        load(spark, data_dir, "catalog_files"),
        "delivered_at",
        workspace.folder("inbox"),
        deliveries.unpack_catalogs,
        csv_files.PATTERN,
    )
    job_factory = partial(
        ingest.CatalogUpsertJob, spark, workspace.folder("state"), file_feed.inbox
    )
    return replay(job_factory, file_feed)
