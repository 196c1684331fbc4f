"""Price, catalog and data quality reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chronoshelf.analytics import catalog, indexes, movements, quality, sketches
from chronoshelf.sources import tables
from chronoshelf.sources.inputs import load
from chronoshelf.workspace import Workspace


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three stored tables as a post-load check."""
    table_names = ("products", "kv_rows", "price_history")
    return quality.profile_tables(
        **{name: load(spark, data_dir, name) for name in table_names}
    )


def change_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of duplicate, incomplete and out-of-order changes, and maximum delay."""
    return quality.compute_feed_health(load(spark, data_dir, "price_changes"))


def catalog_price_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update catalog list prices from the open versions in the price history."""
    products_df = load(spark, data_dir, "products")
    history_df = load(spark, data_dir, "price_history")
    synced_df = catalog.sync_prices(products_df, history_df)
    return tables.replace(Workspace(spark).table("products"), synced_df)


def category_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize list prices per category and overall, with an exact median."""
    return catalog.summarize_prices(load(spark, data_dir, "products"))


def monthly_time_weighted_price(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Compute the time-weighted average price per product and month."""
    history_df = load(spark, data_dir, "price_history")
    return indexes.compute_time_weighted_prices(
        history_df, date(year, 1, 1), date(year, 12, 1)
    )


def category_price_index(
    spark: SparkSession,
    data_dir: str,
    base: date = date(2023, 12, 1),
    last: date = date(2024, 11, 1),
) -> DataFrame:
    """Track inflation per category with a chained Jevons index over month-end prices."""
    history_df = load(spark, data_dir, "price_history")
    products_df = load(spark, data_dir, "products")
    return indexes.compute_chained_jevons_index(history_df, products_df, base, last)


def price_index_product_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly price level, adjusted for each month's mix of repriced products."""
    return indexes.compute_time_product_dummy_index(
        load(spark, data_dir, "price_changes")
    )


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the change log into daily open, high, low and close (OHLC) prices per product."""
    return movements.compute_daily_ohlc(load(spark, data_dir, "price_changes"))


def lowest_price_prior_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each new price with the prior 30-day low to identify genuine discounts."""
    return movements.compute_prior_lows(
        load(spark, data_dir, "price_changes"), period_days=30
    )


def top_movers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category by price movement over the change log."""
    changes_df = load(spark, data_dir, "price_changes")
    products_df = load(spark, data_dir, "products")
    return movements.find_top_movers(changes_df, products_df)


def temporary_price_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find promotions: price cuts of at least 10% that were reversed within 30 days."""
    return movements.find_promotions(load(spark, data_dir, "price_changes"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely data entry errors: prices a factor of five above or below the product median."""
    return movements.find_price_outliers(load(spark, data_dir, "price_changes"))


def approx_repriced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of repriced products per day, per month and overall."""
    return sketches.approx_count_repriced_products(
        load(spark, data_dir, "price_changes")
    )


def approx_version_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of price version lifetime, grouped by start month."""
    return sketches.approx_lifetime_percentiles(load(spark, data_dir, "price_history"))


def approx_most_repriced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters driving history growth: products with at least 0.1% of changes."""
    return sketches.find_most_repriced(load(spark, data_dir, "price_changes"))
