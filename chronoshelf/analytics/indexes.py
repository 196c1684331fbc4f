"""Monthly average prices and price indexes."""

from collections.abc import Callable
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    desc,
    exp,
    expr,
    greatest,
    inline,
    lag,
    least,
    log,
    md5,
    sort_array,
    struct,
    unhex,
)

from chronoshelf.analytics import catalog, movements
from chronoshelf.functions.instants import micros_between, truncate_to_month
from chronoshelf.operators import temporal
from chronoshelf.operators.components import components
from chronoshelf.prices import PRICE_DIMENSION
from chronoshelf.workspace import materialize

# Collect month sets to the driver once if they total at most this many rows; otherwise use Spark.
MAX_FETCHED_MONTHS = 2_000_000
_TOLERANCE = 1e-13


def compute_time_weighted_prices(
    history: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute each product's monthly mean price, weighting distinct versions by time in effect."""
    month_start = col("month_start").cast("timestamp_ntz")
    weight = micros_between(
        greatest("start_dt", month_start), least("end_dt", "next_month")
    )
    return (
        temporal.explode_by_month(
            history.dropna().distinct(), PRICE_DIMENSION, start, end
        )
        .withColumn("weight", weight)
        .where("weight > 0")
        .groupBy("name", "month_start")
        .agg(
            F.sum("weight").alias("covered_micros"),
            expr("sum(double(price) * weight) / sum(weight)").alias("mean_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def compute_chained_jevons_index(
    history: DataFrame, products: DataFrame, base_month: date, end_month: date
) -> DataFrame:
    """Compute a chained Jevons index per category, equal to 100 at the end of `base_month`.

    Each month's `link` is the geometric mean price ratio of products priced at both that month end
    and the previous one, so product entry and exit do not affect the index. In both windows, a
    partition holds at most one row per month.
    """
    priced = history.where(PRICE_DIMENSION.has_key() & (col("price") > 0))
    product_window = Window.partitionBy("name").orderBy("month_end")
    category_window = Window.partitionBy("category_id").orderBy("month_end")
    return (
        temporal.get_month_end_snapshots(priced, PRICE_DIMENSION, base_month, end_month)
        .groupBy("name", "month_end")
        .agg(temporal.resolve_overlaps(PRICE_DIMENSION)["price"].alias("price"))
        .withColumn("before", lag(struct("month_end", "price")).over(product_window))
        .where(col("before.month_end") == date_sub(truncate_to_month("month_end"), 1))
        .join(catalog.categories(products), "name")
        .groupBy("category_id", "month_end")
        .agg(
            count("*").alias("matched"),
            avg(log(col("price") / col("before.price"))).alias("log_link"),
        )
        .withColumn("link", exp("log_link"))
        .withColumn("price_index", 100 * exp(F.sum("log_link").over(category_window)))
        .drop("log_link")
    )


def _aggregate_by_month_set(changes: DataFrame) -> DataFrame:
    """Aggregate the change log into least-squares inputs, with product fixed effects removed.

    Products observed in the same set of `months` are grouped together. Each `month` in a set gets
    one row with the product count and the sum of their log prices, demeaned per product.
    """
    per_product = (
        movements.filter_positive_prices(changes)
        .distinct()
        .groupBy("name", truncate_to_month("changed_at").alias("month"))
        .agg(avg(log("price")).alias("level"))
        .groupBy("name")
        .agg(
            sort_array(collect_list(struct("month", "level"))).alias("seen"),
            avg("level").alias("mean"),
        )
    )
    set_id = unhex(md5(col("seen.month").cast("string"))).alias("months")
    return (
        per_product.select(
            set_id, col("seen.month")[0].alias("first"), "mean", inline("seen")
        )
        .groupBy("months", "first", "month")
        .agg(count("*").alias("products"), expr("sum(level - mean)").alias("deviation"))
    )


def _build_linear_operator(
    month_sets: DataFrame, num_months: int, collect_limit: int
) -> Callable:
    """Build a function mapping month effects to implied deviations, both indexed by `place`."""
    month_sets = month_sets.select("months", "place", "products")

    def matvec_in_spark(effects: np.ndarray) -> np.ndarray:
        lookup = pa.table({"place": np.arange(num_months), "effect": effects})
        set_mean = avg("effect").over(Window.partitionBy("months"))
        sums = (
            month_sets.join(
                broadcast(month_sets.sparkSession.createDataFrame(lookup)), "place"
            )
            .withColumn("deviation", col("products") * (col("effect") - set_mean))
            .groupBy("place")
            .sum("deviation")
        )
        return np.bincount(*sums.toArrow().columns, num_months)

    if month_sets.count() > collect_limit:
        return matvec_in_spark
    set_ids, *columns = month_sets.toArrow().columns
    set_idx = set_ids.combine_chunks().dictionary_encode().indices.to_numpy()
    month_idx, counts = (column.to_numpy() for column in columns)

    def matvec_on_driver(effects: np.ndarray) -> np.ndarray:
        means = np.bincount(set_idx, effects[month_idx]) / np.bincount(set_idx)
        return np.bincount(
            month_idx, counts * (effects[month_idx] - means[set_idx]), num_months
        )

    return matvec_on_driver


def _solve_conjugate_gradient(
    matvec: Callable, deviations: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve by conjugate gradient, preconditioned by `weights`. Zero-weight effects stay at 0."""
    effects = np.zeros(len(deviations))
    residual = deviations
    direction = weights * residual
    error = initial_error = residual @ direction
    while error > _TOLERANCE**2 * initial_error:
        mapped_direction = matvec(direction)
        step = error / (direction @ mapped_direction)
        effects = effects + step * direction
        residual = residual - step * mapped_direction
        error, previous_error = residual @ (weights * residual), error
        direction = weights * residual + error / previous_error * direction
    return effects


def compute_time_product_dummy_index(
    changes: DataFrame, collect_limit: int = MAX_FETCHED_MONTHS
) -> DataFrame:
    """Fit a time-product-dummy index by least squares: log price = product effect + month effect.

    Unlike a simple average, it controls for which products are repriced in each month. The month
    with the most products is the base, at 100. Months connected to it through shared products are
    solved iteratively. Solver vectors have one entry per month, so the date range bounds their size.
    """
    spark = changes.sparkSession
    month_sets = materialize(_aggregate_by_month_set(changes))
    groups = components(month_sets.select("month", "first")).selectExpr(
        "node AS month", "least"
    )
    months = materialize(
        month_sets.groupBy("month")
        .agg(
            F.sum("products").alias("observations"),
            F.sum("deviation").alias("deviation"),
        )
        .join(groups, "month", "left")
        .withColumn("least", coalesce("least", "month"))
    )
    base_first_order = [desc("observations"), "month"]
    connected = months.join(
        months.orderBy(base_first_order).limit(1), "least", "left_semi"
    )
    connected = connected.orderBy(base_first_order).toArrow()
    month_idx = np.arange(len(connected))
    indexed = pa.table({"month": connected["month"], "place": month_idx})

    connected_sets = month_sets.join(broadcast(spark.createDataFrame(indexed)), "month")
    matvec = _build_linear_operator(connected_sets, len(month_idx), collect_limit)
    weights = (month_idx > 0) / connected["observations"].to_numpy()
    effects = _solve_conjugate_gradient(
        matvec, connected["deviation"].to_numpy(), weights
    )
    levels = spark.createDataFrame(
        indexed.append_column("price_index", [100 * np.exp(effects)])
    )
    return months.join(levels, "month", "left").select(
        col("month").alias("month_start"), "observations", "price_index"
    )
