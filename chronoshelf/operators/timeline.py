"""Skew-tolerant ordered window functions.

A standard window sends each key to one task. A `Timeline` first range-partitions every hot key into
slices of consecutive rows, and runs the window per slice. Values needed from other slices (the row
before the boundary, a running sum) come from the same window function run over one summary row per
slice. Without hot keys the plan is a standard window: one shuffle and one sort.

    Timeline.of(changes, ["name"], ["changed_at", "seq"]).annotate(before=previous("price")).rows()

The slice boundaries and summaries are broadcast. Their number is bounded in terms of
`skew.MAX_HOT_KEYS` and does not grow with the input.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc_nulls_first,
    explode,
    get,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chronoshelf.functions.keys import as_column, nulls_last
from chronoshelf.operators.skew import (
    KEY_HASH_COLUMN,
    SPLITS_PER_TASK,
    HotKeys,
    find_hot_keys,
    find_hot_keys_in_sample,
    repartition_for_sort,
    sample_for_skew,
)
from chronoshelf.workspace import materialize

_SAMPLES_PER_SLICE = 16
_STEPS_BETWEEN_BARRIERS = 5
_LANE = "_lane"
_SLICE = "_slice"
_HOT = "_hot"
_TIE = "_tie"
_ORDER = "_order_by_"


@dataclass(frozen=True)
class WindowFrames:
    """Window frames that share the same partitioning and ordering columns."""

    partition: Sequence[str]
    order: Sequence[Column | str]

    @cached_property
    def ordered(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(
            *map(asc_nulls_last, self.order)
        )

    def earlier(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, -1)

    def later(self) -> WindowSpec:
        # Spark recomputes an unbounded-following frame for every row, so reverse the sort instead.
        return self.earlier().orderBy(*map(desc_nulls_first, self.order))

    def whole(self) -> WindowSpec:
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed slice by slice.

    `scan` is the window function itself. `summarize` aggregates a slice to a single value, given
    the value and the row's sort key. `combine` merges the result within a slice with the result
    over the summaries. An `additive` measure is sensitive to duplicate rows.
    """

    value: Column
    scan: Callable[[Column, WindowFrames], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    additive: bool = False


def _offset_measure(
    columns: Sequence[str], offset_fn: Callable, summary_fn: Callable
) -> WindowMeasure:
    def scan(row: Column, frames: WindowFrames) -> Column:
        # Applying lag/lead per field is much faster than applying it to the struct.
        window = frames.ordered
        fields = (offset_fn(row[name]).over(window).alias(name) for name in columns)
        return when(offset_fn(row.isNotNull()).over(window), struct(*fields))

    return WindowMeasure(struct(*columns), scan, summary_fn, coalesce)


def previous(*columns: str) -> WindowMeasure:
    """Return a struct of the previous row's columns, or null for a key's first row."""
    return _offset_measure(columns, lag, max_by)


def following(*columns: str) -> WindowMeasure:
    """Return a struct of the next row's columns, or null for a key's last row."""
    return _offset_measure(columns, lead, min_by)


def _nearest_non_null_measure(
    value: Column, frame: Callable[[WindowFrames], WindowSpec], summary_fn: Callable
) -> WindowMeasure:
    return WindowMeasure(
        value,
        lambda v, frames: last(v, ignorenulls=True).over(frame(frames)),
        lambda v, sort_key: summary_fn(v, when(v.isNotNull(), sort_key)),
        coalesce,
    )


def last_before(value: Column) -> WindowMeasure:
    """Return the last non-null value among preceding rows."""
    return _nearest_non_null_measure(value, WindowFrames.earlier, max_by)


def first_after(value: Column) -> WindowMeasure:
    """Return the first non-null value among following rows."""
    return _nearest_non_null_measure(value, WindowFrames.later, min_by)


def _aggregate_measure(
    value: Column,
    agg_fn: Callable,
    frame: Callable[[WindowFrames], WindowSpec],
    combine: Callable,
) -> WindowMeasure:
    return WindowMeasure(
        value,
        lambda v, frames: agg_fn(v).over(frame(frames)),
        lambda v, _: agg_fn(v),
        combine,
    )


def _prefer_all_slices(within: Column, across: Column) -> Column:
    return coalesce(across, within)


def min_before(value: Column) -> WindowMeasure:
    return _aggregate_measure(value, F.min, WindowFrames.earlier, least)


def min_after(value: Column) -> WindowMeasure:
    return _aggregate_measure(value, F.min, WindowFrames.later, least)


def max_before(value: Column) -> WindowMeasure:
    return _aggregate_measure(value, F.max, WindowFrames.earlier, greatest)


def max_per_key(value: Column) -> WindowMeasure:
    return _aggregate_measure(value, F.max, WindowFrames.whole, _prefer_all_slices)


def sum_per_key(value: Column) -> WindowMeasure:
    return replace(
        _aggregate_measure(value, F.sum, WindowFrames.whole, _prefer_all_slices),
        additive=True,
    )


def sum_before(value: Column) -> WindowMeasure:
    """Return the running sum over preceding rows, or 0 for a key's first row."""
    return WindowMeasure(
        value,
        lambda v, frames: coalesce(F.sum(v).over(frames.earlier()), lit(0)),
        lambda v, _: F.sum(v),
        lambda within, across: within + coalesce(across, lit(0)),
        additive=True,
    )


def rows_before() -> WindowMeasure:
    """Return the zero-based row number within each key."""
    return sum_before(lit(1))


def _position(order: Sequence[Column | str]) -> Column:
    """Build a struct sort key that matches the row ordering."""
    return struct(
        *(key.alias(f"by_{index}") for index, key in enumerate(nulls_last(*order)))
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """The sorted slice boundaries of each hot key.

    `points` is a flat array of all boundaries, and `ranges` holds each key's offsets into it.
    `longest` is the maximum boundary count per key. `tied` is true if too many rows share a sort
    key for the boundaries to split them.
    """

    points: Column
    ranges: DataFrame
    longest: int
    tied: bool

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> _SliceBoundaries | None:
        """Find hot keys and their boundaries from a single sample. Return None if no key is hot."""
        sample_result = sample_for_skew(
            rows.select(*keys, _position(order).alias("_position"))
        )
        if sample_result is None:
            return None
        sample, fraction = sample_result
        sample.persist()
        try:
            hot = find_hot_keys_in_sample(sample, fraction, keys)
            return hot and cls._choose(sample, fraction, keys, hot)
        finally:
            sample.unpersist()

    @classmethod
    def _choose(
        cls, sample: DataFrame, fraction: float, keys: Sequence[str], hot: HotKeys
    ) -> _SliceBoundaries:
        samples_per_slice = hot.piece_rows * fraction
        stride = max(2, min(_SAMPLES_PER_SLICE, int(samples_per_slice)))
        rank = row_number().over(
            Window.partitionBy(KEY_HASH_COLUMN).orderBy("position")
        )
        boundaries = (
            sample.sample(min(1.0, stride / samples_per_slice), seed=2)
            .select(
                xxhash64(*keys).alias(KEY_HASH_COLUMN),
                col("_position").alias("position"),
            )
            .join(broadcast(hot.table), KEY_HASH_COLUMN, "left_semi")
            .withColumn("rank", rank)
            .where(col("rank") % stride == 0)
            .groupBy(KEY_HASH_COLUMN)
            .agg(
                sort_array(collect_set("position")).alias("_cuts"),
                F.count("*").alias("all"),
            )
            .withColumn("lost", col("all") - size("_cuts"))
        )
        # Collect the boundaries so they are identical across plan branches and task retries.
        spark = sample.sparkSession
        collected = boundaries.toArrow()
        boundary_lists = collected["_cuts"].combine_chunks()
        sizes = boundary_lists.value_lengths().to_numpy()
        points = pa.table(
            {
                "_cuts": pa.ListArray.from_arrays(
                    [0, sizes.sum()], boundary_lists.flatten()
                )
            }
        )
        end_offsets = sizes.cumsum(dtype="int32")
        ranges = pa.table(
            {
                KEY_HASH_COLUMN: collected[KEY_HASH_COLUMN],
                _SLICE: end_offsets - sizes,
                "_cuts_end": end_offsets,
            }
        )
        return cls(
            # A scalar subquery shares the array across rows; a join might copy it into each row.
            spark.createDataFrame(points, boundaries.select("_cuts").schema).scalar(),
            spark.createDataFrame(ranges),
            int(sizes.max(initial=0)),
            max(collected["lost"].to_pylist(), default=0) >= SPLITS_PER_TASK / 2,
        )

    def slice(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> DataFrame:
        """Assign slice numbers with an unrolled binary search for boundaries at or before a row."""
        sort_key = col("_position")
        sliced = (
            rows.withColumn(KEY_HASH_COLUMN, xxhash64(*keys))
            .join(broadcast(self.ranges), KEY_HASH_COLUMN, "left")
            .withColumns(
                {_HOT: col(_SLICE).isNotNull(), _SLICE: coalesce(_SLICE, lit(0))}
            )
            .withColumn("_position", when(col(_HOT), _position(order)))
        )
        for bit in reversed(range(self.longest.bit_length())):
            probe = col(_SLICE) + (2**bit - 1)
            reached_boundary = (probe < col("_cuts_end")) & (
                get(self.points, probe) <= sort_key
            )
            step = when(col(_HOT) & reached_boundary, 2**bit).otherwise(0)
            sliced = sliced.withColumn(_SLICE, col(_SLICE) + step)
            if bit and bit % _STEPS_BETWEEN_BARRIERS == 0:
                # Catalyst inlines chained columns, so the expression would grow exponentially with
                # the number of steps. A generator acts as an optimization barrier.
                sliced = sliced.withColumn(_SLICE, explode(array(_SLICE)))
        return sliced.drop(KEY_HASH_COLUMN, "_cuts_end", "_position")


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Chained operations share a single shuffle."""

    _rows: DataFrame
    _keys: Sequence[str]
    _frames: WindowFrames
    # The rows before any shuffle, possibly with duplicates. A cheaper source for slice summaries.
    _unshuffled: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        *,
        drop_copies: bool = False,
        drawn_from: Sequence[DataFrame] = (),
        count: int = 0,
    ) -> Timeline:
        """Order each key's rows ascending, nulls last. Null keys form their own group.

        With `drop_copies`, rows are deduplicated on the key and ordering columns. Otherwise ties
        are kept, and their relative order is only stable within one `annotate` call.

        Slicing scans the rows several times. If they are expensive to compute, pass their source
        DataFrames as `drawn_from`: these are checked for hot keys first, and the rows are
        materialized if any are found.

        If the row `count` is given, enough partitions are used to keep each task's sort small.
        """
        boundaries = None
        if not drawn_from:
            boundaries = _SliceBoundaries.find(rows, keys, order)
        elif find_hot_keys(
            reduce(DataFrame.union, (df.select(*keys) for df in drawn_from)), keys
        ):
            rows = materialize(rows)
            boundaries = _SliceBoundaries.find(rows, keys, order)
        if boundaries and boundaries.tied and drop_copies:
            rows = rows.distinct()
        elif boundaries and boundaries.tied:
            rows = materialize(rows.withColumn(_TIE, monotonically_increasing_id()))
            order = [*order, _TIE]
            boundaries = _SliceBoundaries.find(rows, keys, order)
        partition_columns = list(keys)
        if boundaries:
            rows = boundaries.slice(rows, keys, order)
            partition_columns += [_SLICE, _HOT]
        # Sorting by a hash first avoids most comparisons of long keys.
        rows = rows.withColumn(_LANE, xxhash64(*partition_columns))
        # Windows share a sort only if they are ordered by column references, not expressions.
        named_order = {
            by if isinstance(by, str) else f"{_ORDER}{n}": by
            for n, by in enumerate(order)
        }
        computed_columns = {
            name: by for name, by in named_order.items() if isinstance(by, Column)
        }
        unshuffled, order = rows.withColumns(computed_columns), list(named_order)
        rows = repartition_for_sort(unshuffled, count, _LANE)
        timeline = cls(
            rows, keys, WindowFrames([_LANE, *partition_columns], order), unshuffled
        )
        if not drop_copies:
            return timeline
        window = timeline._frames.ordered
        matches_previous = (
            lag(column).over(window).eqNullSafe(column)
            for column in map(as_column, order)
        )
        is_duplicate = reduce(
            operator.and_, matches_previous, row_number().over(window) > 1
        )
        return replace(
            timeline, _rows=rows.withColumn("_copy", is_duplicate).where("NOT _copy")
        )

    def annotate(self, **measures: WindowMeasure) -> Timeline:
        """Add a column for each measure."""
        rows = self._rows.withColumns(
            {
                name: measure.scan(measure.value, self._frames)
                for name, measure in measures.items()
            }
        )
        if _SLICE not in self._frames.partition:
            return self._with_rows(rows)
        same_slice = self._slice_id() == col("_carry.slice")
        combined = {
            name: measure.combine(col(name), col(f"_carry.values.{name}"))
            for name, measure in measures.items()
        }
        joined = rows.join(broadcast(self._carries(measures)), same_slice, "left")
        return self._with_rows(joined.withColumns(combined).drop("_carry"))

    def where(self, condition: Column) -> Timeline:
        """Filter the rows. Subsequent measures are computed over the remaining rows only."""
        return self._with_rows(self._rows.where(condition))

    def with_columns(self, **columns: Column) -> Timeline:
        return self._with_rows(self._rows.withColumns(columns))

    def rows(self) -> DataFrame:
        computed_columns = (
            name for name in self._frames.order if name.startswith(_ORDER)
        )
        return self._rows.drop(_LANE, _SLICE, _HOT, _TIE, "_copy", *computed_columns)

    def _with_rows(self, rows: DataFrame) -> Timeline:
        return replace(self, _rows=rows, _unshuffled=None)

    def _carries(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """For each slice of a hot key, compute every measure over that key's slice summaries."""
        source = self._unshuffled
        if source is None or any(measure.additive for measure in measures.values()):
            source = self._rows
        sort_key = _position(self._frames.order)
        slice_frames = WindowFrames(self._keys, [_SLICE])
        summaries = (
            source.where(_HOT)
            .groupBy(*self._frames.partition)
            .agg(
                *(
                    m.summarize(m.value, sort_key).alias(name)
                    for name, m in measures.items()
                )
            )
        )
        values = struct(
            *(
                measure.scan(col(name), slice_frames).alias(name)
                for name, measure in measures.items()
            )
        )
        return summaries.select(
            struct(self._slice_id().alias("slice"), values.alias("values")).alias(
                "_carry"
            )
        )

    def _slice_id(self) -> Column:
        """Identify a slice by two hashes, to avoid broadcasting arbitrarily long keys."""
        return struct(_LANE, xxhash64(lit(1), *self._frames.partition).alias("check"))
