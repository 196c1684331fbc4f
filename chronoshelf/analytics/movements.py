"""Price movement analytics over the change log. Duplicate deliveries are always counted once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    lit,
    row_number,
    struct,
    when,
)

from chronoshelf.analytics import catalog
from chronoshelf.functions.instants import (
    MICROS_PER_DAY,
    truncate_to_day,
    days,
    timestamp_lit,
    seconds_interval,
    to_micros,
)
from chronoshelf.functions.keys import holds
from chronoshelf.operators.medians import compute_medians
from chronoshelf.operators.scd2 import build_change_timeline
from chronoshelf.operators.skew import lookup_join
from chronoshelf.operators.timeline import (
    Timeline,
    following,
    last_before,
    min_after,
    min_before,
    previous,
)
from chronoshelf.prices import PRICE_DIMENSION

_PRICE_UPPER_BOUND = 2**31


def filter_named_changes(changes: DataFrame) -> DataFrame:
    return changes.where("name IS NOT NULL").select(
        "seq", "name", "price", "changed_at"
    )


def filter_positive_prices(changes: DataFrame) -> DataFrame:
    return filter_named_changes(changes).where("price > 0")


def _change_order_struct() -> Column:
    """Return a sortable struct whose min and max are the earliest and latest change."""
    return struct("changed_at", "seq", "price")


def compute_daily_ohlc(changes: DataFrame) -> DataFrame:
    """Compute each product's open, high, low and close price for each day it was repriced."""
    return (
        filter_named_changes(changes)
        .where("price IS NOT NULL")
        .distinct()
        .groupBy("name", truncate_to_day("changed_at").alias("change_day"))
        .agg(
            F.min(_change_order_struct())["price"].alias("first_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max(_change_order_struct())["price"].alias("last_price"),
            count("*").alias("changes"),
        )
    )


def get_bitemporal_prices(changes: DataFrame, at: str) -> DataFrame:
    """Return each product's price as of `at`, both as known then and with late-arriving changes."""
    known, final = col("known"), col("final")
    return (
        changes.where(
            PRICE_DIMENSION.has_key()
            & (col("changed_at") <= timestamp_lit(at) - seconds_interval(1))
        )
        .groupBy("name")
        .agg(
            F.max(
                when(col("received_at") <= timestamp_lit(at), _change_order_struct())
            ).alias("known"),
            F.max(_change_order_struct()).alias("final"),
        )
        .select(
            "name",
            known["seq"].alias("known_seq"),
            known["price"].alias("known_price"),
            final["seq"].alias("final_seq"),
            final["price"].alias("final_price"),
            (known.isNull() | ~known["price"].eqNullSafe(final["price"])).alias(
                "restated"
            ),
        )
    )


def find_top_movers(
    changes: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products per category by absolute relative change, first to last price.

    Spark applies the limit in each task before the shuffle, so large categories add no extra cost.
    """
    first_price = col("first_price")
    last_price = col("last_price")
    rank_window = Window.partitionBy("category_id").orderBy(
        F.abs("relative_change").desc(), "name"
    )
    return (
        filter_positive_prices(changes)
        .groupBy("name")
        .agg(
            F.min(_change_order_struct())["price"].alias("first_price"),
            F.max(_change_order_struct())["price"].alias("last_price"),
        )
        .where(first_price != last_price)
        .withColumn("relative_change", (last_price - first_price) / first_price)
        .join(catalog.categories(products), "name")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(
            "category_id",
            "place",
            "name",
            "first_price",
            "last_price",
            "relative_change",
        )
    )


def find_promotions(
    changes: DataFrame, min_percent: int = 10, within_days: int = 30
) -> DataFrame:
    """Find discounts that the next price change fully reverses within `within_days` days."""
    regular = col("before.price")
    next_change = col("after")
    is_discount = col("price").cast("long") * 100 <= regular.cast("long") * (
        100 - min_percent
    )
    is_within_window = next_change["changed_at"] <= col("changed_at") + days(
        within_days
    )
    return (
        build_change_timeline(
            filter_positive_prices(changes), PRICE_DIMENSION, changed_only=True
        )
        .annotate(before=previous("price"), after=following("price", "changed_at"))
        .rows()
        .where(is_discount & is_within_window & (next_change["price"] >= regular))
        .select(
            "seq",
            "name",
            regular.alias("regular_price"),
            col("price").alias("cut_price"),
            col("changed_at").alias("cut_at"),
            next_change["changed_at"].alias("restored_at"),
        )
    )


def find_price_outliers(
    changes: DataFrame, factor: int = 5, min_prices: int = 5
) -> DataFrame:
    """Find prices at least `factor` times above or below the product's median positive price."""
    positive_prices = filter_positive_prices(changes).drop("changed_at")
    medians = compute_medians(positive_prices, ["name"], "price", identity=["seq"])
    medians = medians.where(col("size") >= min_prices)
    price = col("price").cast("long")
    median = col("median")
    direction = when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        lookup_join(
            filter_named_changes(changes).drop("changed_at"), medians, ["name"], "inner"
        )
        .where(direction.isNotNull())
        .select(
            "seq",
            "name",
            "price",
            median.alias("median_price"),
            direction.alias("direction"),
        )
        .distinct()
    )


def compute_prior_lows(changes: DataFrame, period_days: int = 30) -> DataFrame:
    """Compute the lowest price in effect during the lookback period before each change.

    A sliding window would rescan the period for every row. Instead, time is split into blocks one
    period long, so any lookback spans a suffix of one block and a prefix of the next (van Herk,
    1992). Each change emits three events on its product's timeline: a query, an entry event just
    after it, and an exit event one period later. A query takes the minimum of the prices that
    entered earlier in its block, those that exit later in its block, and the last one to exit,
    which was in effect at the start of its lookback period.
    """
    query_event, entry_event, exit_event = range(3)
    period_micros = period_days * MICROS_PER_DAY
    event, price = col("event"), col("price")
    events = (
        filter_positive_prices(changes)
        .select("seq", "name", "price", to_micros("changed_at").alias("at"))
        .withColumn("event", explode(lit([query_event, entry_event, exit_event])))
        .withColumn(
            "at", col("at") + when(event == exit_event, period_micros).otherwise(0)
        )
    )
    # Offset prices by block so that values from other blocks exceed any valid price.
    offset = (
        expr(f"(at - pmod(at, {period_micros})) DIV {period_micros}")
        * _PRICE_UPPER_BOUND
    )
    low = least(col("entered") + offset, col("leaving") - offset, "in_force").try_cast(
        "int"
    )
    return (
        Timeline.of(events, ["name"], ["at", "event", "seq"], drop_copies=True)
        .annotate(
            entered=min_before(when(event == entry_event, price - offset)),
            in_force=last_before(when(event == exit_event, price)),
            leaving=min_after(when(event == exit_event, price + offset)),
        )
        .rows()
        .where(event == query_event)
        .select(
            "seq", "price", low.alias("prior_low"), holds(price < low).alias("real_cut")
        )
    )
