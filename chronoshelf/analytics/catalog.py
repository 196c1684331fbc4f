"""Catalog lookups and statistics. Titles can repeat, so lookups aggregate to one row per title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, struct, try_divide, when

from chronoshelf.operators import temporal
from chronoshelf.operators.medians import compute_medians
from chronoshelf.operators.skew import lookup_join
from chronoshelf.prices import PRICE_DIMENSION
from chronoshelf.workspace import materialize


def _group_by_title(products: DataFrame):
    return products.where("title IS NOT NULL").groupBy(col("title").alias("name"))


def get_max_prices(products: DataFrame) -> DataFrame:
    """Return each title as `name` with its maximum `price`, which is null if it has no price."""
    return _group_by_title(products).agg(F.max("price").alias("price"))


def get_list_prices(products: DataFrame) -> DataFrame:
    """Return each title that has a positive price as `name`, with its maximum as `list_price`."""
    return get_max_prices(products.where("price > 0")).withColumnRenamed(
        "price", "list_price"
    )


def categories(products: DataFrame) -> DataFrame:
    """Return each categorized title as `name` with its minimum `category_id`."""
    categorized = products.where("category_id IS NOT NULL")
    return _group_by_title(categorized).agg(F.min("category_id").alias("category_id"))


def sync_prices(products: DataFrame, history: DataFrame) -> DataFrame:
    """Return the catalog with each list price updated to the title's current price, if any."""
    latest_price = temporal.resolve_overlaps(PRICE_DIMENSION)["price"]
    current_prices = (
        history.where(PRICE_DIMENSION.is_open() & col("price").isNotNull())
        .groupBy(col("name").alias("title"))
        .agg(latest_price.alias("current_price"))
    )
    status = (
        when(col("current_price").isNull(), "no_current")
        .when(col("current_price") == col("price"), "same")
        .otherwise("updated")
    )
    return lookup_join(products, current_prices, ["title"], "left").select(
        "id",
        "category_id",
        "title",
        col("price").alias("old_price"),
        coalesce("current_price", "price").alias("price"),
        status.alias("status"),
    )


def summarize_prices(products: DataFrame) -> DataFrame:
    """Compute row counts and min, max, mean and exact median price, per category and overall.

    Rows are deduplicated first. All statistics come from a single price histogram, which is much
    smaller than the catalog.
    """
    price, count = col("price"), col("count")
    group = struct(
        grouping("category_id").cast("boolean").alias("is_total"), "category_id"
    )
    histogram = materialize(
        products.distinct()
        .groupingSets([["category_id", "price"], ["price"]], "category_id", "price")
        .agg(group.alias("group"), F.count("*").alias("count"))
        .drop("category_id")
    )
    zero_total_row = products.sparkSession.sql(
        "SELECT named_struct('is_total', true, 'category_id', CAST(NULL AS BIGINT)) AS group, "
        "0 AS count"
    )
    priced_rows = F.sum(when(price.isNotNull(), count).otherwise(0))
    totals = (
        histogram.unionByName(zero_total_row, allowMissingColumns=True)
        .groupBy("group")
        .agg(
            F.sum(count).alias("product_rows"),
            priced_rows.alias("priced_rows"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            try_divide(F.sum(price.cast("double") * count), priced_rows).alias(
                "mean_price"
            ),
        )
    )
    medians = compute_medians(
        histogram.where(price.isNotNull()), ["group"], "price", weight=count
    )
    return totals.join(medians, "group", "left").select(
        "group.*", *totals.columns[1:], col("median").alias("median_price")
    )
