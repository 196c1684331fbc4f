"""Range-partition a corpus into shards of nearly equal byte size, using sampled key boundaries.

Keys are sampled with probability proportional to row size, and the sample's quantiles split the key
space into ranges much smaller than a shard. The exact size of each range is then computed.
Oversized ranges are resampled and split again: by ID when a single key fills a range, and by row
within duplicates of one ID. Finally, consecutive ranges are assigned to shards by exact size.

- Each shard is within 1/16 of the mean size, or about one row if that is larger.
- Rows with equal keys are adjacent, and share a shard unless together they overflow a range.
- Null keys and IDs sort first. A size that is null or below 1 is treated as 1.
- Duplicate rows each get their own slot. With fewer rows than shards, some shards are empty.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    xxhash64,
)

from chronoshelf.llm.rows import pack_row, unpack_row, uniform
from chronoshelf.llm.steps import materialize

# A prefix of a row's sort key. Each value is wrapped in its own tuple, which is empty for null.
RangeBoundary = tuple[tuple, ...]

_SORT_COLUMNS = ("key", "tie", "serial")
_RANGES_PER_SHARD = 64
_RANGE_BYTES = 64 << 20
# Limits the size of the sample and the boundaries, the only data collected or broadcast.
_MAX_RANGES = 1 << 16
_SAMPLES_PER_RANGE = 16
_OVERSIZE_FACTOR = 4


def _to_sort_key(values: Sequence) -> RangeBoundary:
    return tuple(() if value is None else (value,) for value in values)


def _with_range(rows: DataFrame, boundaries: list[RangeBoundary]) -> DataFrame:
    if not boundaries:
        return rows.withColumn("range", lit(0))
    broadcast_boundaries = rows.sparkSession.sparkContext.broadcast(boundaries)

    @arrow_udf("int")
    def find_range(key: pa.Array, tie: pa.Array, serial: pa.Array) -> pa.Array:
        sort_keys = map(
            _to_sort_key, zip(key.to_pylist(), tie.to_pylist(), serial.to_pylist())
        )
        return pa.array(
            [
                bisect_right(broadcast_boundaries.value, sort_key)
                for sort_key in sort_keys
            ],
            pa.int32(),
        )

    return rows.withColumn("range", find_range(*_SORT_COLUMNS))


def _collect_range_sizes(ranged: DataFrame) -> list[Row]:
    range_stats = ranged.groupBy("range").agg(
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
        count("*").alias("rows"),
    )
    return sorted(range_stats.collect())


def _is_oversized(weight: Row, target: float) -> bool:
    """Return whether a range needs to be split.

    A range dominated by one large row is exempt, since sampling would find only that row.
    """
    return weight.size > max(_OVERSIZE_FACTOR * target, weight.largest + target / 2)


def _sample(
    ranged: DataFrame, overfull: list[int], depth: int, step: float
) -> list[tuple]:
    """Sample oversized ranges about every `step` bytes; return sorted (range, sort key, weight)."""
    probability = least(col("size") / step, lit(1.0))
    random_value = uniform(lit(depth), *_SORT_COLUMNS[: max(depth, 2)])
    sampled = (
        ranged.where(random_value < probability)
        .where(col("range").isin(overfull))
        .groupBy("range", *_SORT_COLUMNS[:depth])
        .agg(F.sum(col("size") / probability))
        .toArrow()
    )
    values = zip(*(column.to_pylist() for column in sampled.columns))
    return sorted(
        (range_id, _to_sort_key(sort_values), weight)
        for range_id, *sort_values, weight in values
    )


def _compute_range_boundaries(
    sample: list[tuple], target: float
) -> Iterator[RangeBoundary]:
    """Yield boundaries about `target` bytes apart, splitting within a key only if it is too big."""
    key_weights = Counter()
    for _, sort_key, weight in sample:
        key_weights[sort_key[0]] += weight
    for _, range_samples in groupby(sample, key=lambda entry: entry[0]):
        current_size, previous_key = 0.0, None
        for _, sort_key, weight in range_samples:
            is_new_key = sort_key[0] != previous_key
            previous_key = sort_key[0]
            can_split = (
                is_new_key or key_weights[sort_key[0]] > _OVERSIZE_FACTOR * target / 2
            )
            if current_size and current_size + weight / 2 > target and can_split:
                yield sort_key[:1] if is_new_key else sort_key
                current_size = 0.0
            current_size += weight


def _assign_ranges_to_shards(range_stats: list[Row], num_shards: int) -> pa.Table:
    """Assign each range to the shard containing its midpoint, starting at the next free slot."""
    total_size = sum(stats.size for stats in range_stats)
    cumulative_size = 0
    shard_row_counts = Counter()
    assignments = []
    for stats in range_stats:
        shard = (2 * cumulative_size + stats.size) * num_shards // (2 * total_size)
        assignments.append(
            {
                "range": stats.range,
                "shard": shard,
                "first_slot": shard_row_counts[shard],
            }
        )
        cumulative_size += stats.size
        shard_row_counts[shard] += stats.rows
    schema = pa.schema(
        {"range": pa.int32(), "shard": pa.int32(), "first_slot": pa.int64()}
    )
    return pa.Table.from_pylist(assignments, schema)


def assign_shards(
    docs: DataFrame, num_shards: int, key: Column, size: Column, *, id: str = "doc_id"
) -> DataFrame:
    """Add `shard` and `slot`, the row's consecutive index within its shard. Both are zero-based.

    Shards and slots are ordered by `key`, which must be a short string, bytes, an integer or a
    date. Using a content hash as the key randomizes the corpus order and keeps duplicates together.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    # Serial numbers break ties between identical rows. Materialize to keep them stable on retries.
    rows = materialize(
        pack_row(
            docs,
            key=key,
            tie=xxhash64(col(id)),
            serial=monotonically_increasing_id(),
            size=greatest(size.cast("long"), lit(1)),
        )
    )
    boundaries, depth = [], 1
    ranged = _with_range(rows, boundaries)
    range_stats = _collect_range_sizes(ranged)
    total_size = sum(stats.size for stats in range_stats)
    target = total_size / max(
        num_shards * _RANGES_PER_SHARD, min(total_size / _RANGE_BYTES, _MAX_RANGES)
    )
    while oversized_ranges := [
        stats.range for stats in range_stats if _is_oversized(stats, target)
    ]:
        sample = _sample(ranged, oversized_ranges, depth, target / _SAMPLES_PER_RANGE)
        boundaries = sorted({*boundaries, *_compute_range_boundaries(sample, target)})
        ranged = _with_range(rows, boundaries)
        range_stats, depth = _collect_range_sizes(ranged), depth + 1

    assignments = docs.sparkSession.createDataFrame(
        _assign_ranges_to_shards(range_stats, num_shards)
    )
    index_in_range = (
        row_number().over(Window.partitionBy("range").orderBy(*_SORT_COLUMNS)) - 1
    )
    sharded = ranged.join(broadcast(assignments), "range", "left")
    return unpack_row(
        sharded.withColumn("slot", col("first_slot") + index_in_range), "shard", "slot"
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a new Parquet directory partitioned by shard, with file names following slot order."""
    partitioned = materialize(sharded).repartitionByRange("shard", "slot")
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)
