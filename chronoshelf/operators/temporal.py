"""Temporal queries on SCD2 tables: full history, current versions and point-in-time lookups."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    getbit,
    greatest,
    last_day,
    least,
    length,
    lit,
    month,
    sequence,
    struct,
    when,
    year,
)

from chronoshelf.functions.instants import (
    timestamp_lit,
    seconds_interval,
    to_micros,
    format_timestamp,
)
from chronoshelf.operators.dimension import Dimension
from chronoshelf.operators.skew import salted_inner_join, lookup_join
from chronoshelf.operators.timeline import Timeline, last_before
from chronoshelf.workspace import materialize

_GRID_LEVELS = 15


def format_bounds(history: DataFrame, dim: Dimension) -> DataFrame:
    """Format validity bounds as strings, as the open-end sentinel overflows a pandas timestamp."""
    return history.withColumns(
        {dim.start: format_timestamp(dim.start), dim.end: format_timestamp(dim.end)}
    )


def current(history: DataFrame, dim: Dimension) -> DataFrame:
    """Return the keys and attributes of open versions, regardless of the current time."""
    return history.where(dim.is_open()).select(*dim.keys, *dim.attributes)


def as_of(history: DataFrame, dim: Dimension, at: str | None) -> DataFrame:
    """Return the keys and attributes of the versions valid at the given timestamp."""
    return history.where(dim.is_valid_at(timestamp_lit(at))).select(
        *dim.keys, *dim.attributes
    )


def resolve_overlaps(dim: Dimension, condition: Column | None = None) -> Column:
    """Return an aggregate that resolves overlaps by latest start, then by highest attributes."""
    version = struct(dim.start, *dim.attributes)
    return F.max(version if condition is None else when(condition, version))


def diff_snapshots(
    history: DataFrame, dim: Dimension, before: str, after: str
) -> DataFrame:
    """Return the keys that were added, removed or changed between two timestamps.

    `old` and `new` are structs of the attributes, and null where the key had no version.
    """
    valid_before = dim.is_valid_at(timestamp_lit(before))
    valid_after = dim.is_valid_at(timestamp_lit(after))
    return (
        history.where(dim.has_key() & (valid_before | valid_after))
        .groupBy(*dim.keys)
        .agg(
            resolve_overlaps(dim, valid_before).dropFields(dim.start).alias("old"),
            resolve_overlaps(dim, valid_after).dropFields(dim.start).alias("new"),
        )
        .where(~col("old").eqNullSafe(col("new")))
    )


def explode_by_month(
    history: DataFrame, dim: Dimension, start_date: date, end_date: date
) -> DataFrame:
    """Explode each version into one row per calendar month that it overlaps.

    Covers the months of `start_date` through `end_date`. Adds `month_start`, a date, and
    `next_month`, the timestamp at which the following month starts.
    """

    def month_offset(bound: str) -> Column:
        return (year(bound) - start_date.year) * 12 + month(bound) - start_date.month

    max_offset = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month
    )
    start_offset = greatest(month_offset(dim.start), lit(0))
    end_offset = least(month_offset(dim.end), lit(max_offset))
    return (
        history.where(dim.has_bounds() & (start_offset <= end_offset))
        .withColumn("_offset", explode(sequence(start_offset, end_offset)))
        .withColumn(
            "month_start", add_months(lit(f"{start_date:%Y-%m}-01"), col("_offset"))
        )
        .withColumn("next_month", add_months("month_start", 1).cast("timestamp_ntz"))
        .drop("_offset")
    )


def get_month_end_snapshots(
    history: DataFrame, dim: Dimension, start_date: date, end_date: date
) -> DataFrame:
    """Return each version once per `month_end` on which it was valid at 23:59:59. No shuffle."""
    return (
        explode_by_month(history, dim, start_date, end_date)
        .where(dim.is_valid_at(col("next_month") - seconds_interval(1)))
        .select(last_day("month_start").alias("month_end"), *history.columns)
    )


def point_in_time_join(
    facts: DataFrame, at: str, history: DataFrame, dim: Dimension
) -> DataFrame:
    """Join each fact to the attributes of every version of its key valid at its `at` column.

    Joining on the key alone would compare every fact of a hot key with all its versions. Instead
    this is a binned range join, with time bins that grow 16x per level. A version is assigned to
    the finest level whose bins exceed its duration, where it spans one or two bins shared with few
    other versions. A fact probes one bin on each level that its key uses.
    """

    def bin_index(micros_column: str) -> Column:
        return call_function("shiftright", col(micros_column), col("_level") * 4)

    versions = (
        history.where(dim.has_key() & (col(dim.start) <= col(dim.end)))
        .withColumns({"_from": to_micros(dim.start), "_to": to_micros(dim.end)})
        .select(*dim.keys, *dim.attributes, "_from", "_to")
        .withColumn("_level", length(F.hex(col("_to") - col("_from"))))
    )
    binned_versions = versions.withColumn(
        "_cell", explode(sequence(bin_index("_from"), bin_index("_to")))
    )
    level_bit = call_function("shiftleft", lit(1), col("_level"))
    level_masks = versions.groupBy(*dim.keys).agg(bit_or(level_bit).alias("_levels"))
    # Materialize to avoid recomputation: the probes are read for skew detection, then for the join.
    probes = (
        materialize(
            lookup_join(
                facts.where(col(at).isNotNull()), level_masks, dim.keys, "inner"
            )
        )
        .withColumn("_at", to_micros(at))
        .withColumn("_level", explode(sequence(lit(1), lit(_GRID_LEVELS))))
        .where(getbit("_levels", "_level") == 1)
        .withColumn("_cell", bin_index("_at"))
        .drop("_levels")
    )
    return (
        salted_inner_join(probes, binned_versions, [*dim.keys, "_level", "_cell"])
        .where(col("_at").between(col("_from"), col("_to")))
        .select(*facts.columns, *dim.attributes)
    )


def join_histories(left: DataFrame, right: DataFrame, dim: Dimension) -> DataFrame:
    """Return one row per pair of overlapping versions of a key, bounded by their intersection.

    `left` and `right` in the result are structs of each side's other columns. Within one history a
    key's versions must not overlap. Of the other side's earlier-starting versions, a version can
    then overlap only the latest, so one ordered pass finds all pairs without further comparisons.
    """

    def to_events(history: DataFrame, side: str) -> DataFrame:
        payload_columns = (
            name for name in history.columns if name not in (*dim.keys, dim.start)
        )
        valid_versions = history.where(dim.has_key() & (col(dim.start) <= col(dim.end)))
        return valid_versions.select(
            *dim.keys, dim.start, struct(*payload_columns).alias(side)
        )

    events = to_events(left, "left").unionByName(
        to_events(right, "right"), allowMissingColumns=True
    )
    return (
        Timeline.of(materialize(events), dim.keys, [dim.start, col("left").isNull()])
        .annotate(_left=last_before(col("left")), _right=last_before(col("right")))
        .rows()
        .withColumns({side: coalesce(side, f"_{side}") for side in ("left", "right")})
        .dropna(subset=["left", "right"])
        .withColumn(dim.end, least(col("left")[dim.end], col("right")[dim.end]))
        .where(col(dim.start) <= col(dim.end))
        .select(*dim.keys, "left", "right", dim.start, dim.end)
    )
