"""Hot key detection and skew-aware joins.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle. Most joins here have an aggregate on one side and do not qualify, so hot keys are salted.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import DatetimeType, NumericType, StringType

MIN_HOT_ROWS = "spark.chronoshelf.skew.minHotRows"
MIN_INPUT_BYTES = "spark.chronoshelf.skew.minInputBytes"
_DEFAULTS = {MIN_HOT_ROWS: 10_000, MIN_INPUT_BYTES: 1 << 20}

# At most this many keys are salted, into at most twice as many buckets. This bounds all collected
# and broadcast data, while keeping every key within the per-task row limit for up to 10^12 rows.
MAX_HOT_KEYS = 1 << 20
# A key with more rows than this is hot even if the session has few shuffle partitions.
_ROWS_PER_TASK = 1_000_000
# Salt buckets are much smaller than a partition, so hash partitioning distributes them evenly.
SPLITS_PER_TASK = 8

_SAMPLES_PER_HOT_KEY = 32
_COSTLY_BYTES_PER_TASK = 1 << 20

KEY_HASH_COLUMN = "_key_hash"
_HASHABLE_TYPES = (NumericType, StringType, DatetimeType)


@dataclass(frozen=True)
class HotKeys:
    """Hot keys and their salt bucket counts.

    `table` has one row (`_key_hash`, `_pieces`) per hot key. A bucket has about `piece_rows` rows.
    """

    table: DataFrame
    piece_rows: float


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_int_conf(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size in bytes of the leaf nodes in the DataFrame's logical plan."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )
    return sum(int(str(size)) for size in sizes)


def _is_small(rows: DataFrame) -> bool:
    """Return whether the input is small enough that Spark would process it in one task anyway."""
    return estimate_source_bytes(rows) < _get_int_conf(
        rows.sparkSession, MIN_INPUT_BYTES
    )


def _will_be_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the auto-broadcast join threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_across_cores(rows: DataFrame, *by: Column | str) -> DataFrame:
    """Hash-partition rows across all cores before an expensive per-row operation.

    AQE would otherwise coalesce them into too few partitions.
    """
    spark = rows.sparkSession
    partitions_by_size = min(
        get_shuffle_partitions(spark),
        estimate_source_bytes(rows) // _COSTLY_BYTES_PER_TASK,
    )
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, partitions_by_size), *by
    )


def repartition_for_sort(rows: DataFrame, count: int, *by: str) -> DataFrame:
    """Repartition before sorting about `count` rows if there are too few shuffle partitions."""
    num_partitions = math.ceil(count / _ROWS_PER_TASK)
    return (
        rows.repartition(num_partitions, *by)
        if num_partitions > get_shuffle_partitions(rows.sparkSession)
        else rows
    )


def sample_for_skew(rows: DataFrame) -> tuple[DataFrame, float] | None:
    """Return a sample sized to detect every hot key and its fraction, or None for small inputs.

    The sample only affects partitioning: results are the same whichever rows are sampled.
    """
    if _is_small(rows):
        return None
    fraction = min(
        1.0, _SAMPLES_PER_HOT_KEY / _get_int_conf(rows.sparkSession, MIN_HOT_ROWS)
    )
    return rows.sample(fraction, seed=1), fraction


def find_hot_keys_in_sample(
    sample: DataFrame, fraction: float, keys: Sequence[str]
) -> HotKeys | None:
    spark = sample.sparkSession
    min_rows = _get_int_conf(spark, MIN_HOT_ROWS)
    top_keys = (
        sample.select(xxhash64(*keys).alias(KEY_HASH_COLUMN))
        .rollup(KEY_HASH_COLUMN)
        .agg((F.count("*") / fraction).alias("size"))
        .where(col("size") > min_rows)
        .orderBy(desc("size"))
        .take(MAX_HOT_KEYS + 1)
    )
    key_sizes = dict(top_keys)
    total_rows = key_sizes.pop(None, 0)
    hot_threshold = max(
        min_rows, min(total_rows / get_shuffle_partitions(spark), _ROWS_PER_TASK)
    )
    rows_per_bucket = max(hot_threshold / SPLITS_PER_TASK, total_rows / MAX_HOT_KEYS)
    bucket_counts = {
        key: math.ceil(size / rows_per_bucket)
        for key, size in key_sizes.items()
        if size > hot_threshold
    }
    if not bucket_counts:
        return None
    table = pa.table(
        {KEY_HASH_COLUMN: list(bucket_counts), "_pieces": list(bucket_counts.values())}
    )
    return HotKeys(spark.createDataFrame(table), rows_per_bucket)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys with too many rows for one task, or None if there are none."""
    sample_result = sample_for_skew(rows.select(*keys))
    return sample_result and find_hot_keys_in_sample(*sample_result, keys)


def _with_salt(
    rows: DataFrame, key_hash: Column, hot: HotKeys, name: str, salt: Column
) -> DataFrame:
    """Add the salt column `name`, computed from `_pieces`, the bucket count for the row's key."""
    return (
        rows.withColumn(KEY_HASH_COLUMN, key_hash)
        .join(broadcast(hot.table), KEY_HASH_COLUMN, "left")
        .fillna(1, ["_pieces"])
        .select(*rows.columns, salt.alias(name))
    )


def _salt_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot: HotKeys, name: str
) -> DataFrame:
    # The partition ID spreads duplicate rows across buckets. Unlike a random salt, the partition ID
    # and row hash are deterministic across task retries.
    hashable_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, _HASHABLE_TYPES)
    ]
    salt = pmod(xxhash64(spark_partition_id(), *hashable_columns), col("_pieces"))
    return _with_salt(rows, xxhash64(*keys), hot, name, salt)


def _replicate_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    name: str,
    reference_df: DataFrame,
) -> DataFrame:
    # Cast to the other side's key types: equal values only hash equally if their types match.
    key_hash = xxhash64(
        *(col(key).try_cast(reference_df.schema[key].dataType) for key in keys)
    )
    all_salts = explode(sequence(lit(0), col("_pieces") - 1))
    return _with_salt(rows, key_hash, hot, name, all_salts)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one row per key.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. Neither side has to be small.
    """
    hot = None if _will_be_broadcast(lookup) else find_hot_keys(rows, keys)
    if hot is None:
        return rows.join(lookup, list(keys), how)
    replicated_lookup = _replicate_hot_keys(lookup, keys, hot, "_salt", rows)
    return (
        _salt_hot_keys(rows, keys, hot, "_salt")
        .join(replicated_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )


def salted_inner_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, salting hot keys on either side."""
    if _will_be_broadcast(left) or _will_be_broadcast(right):
        return left.join(right, list(keys))
    left_hot = find_hot_keys(left, keys)
    right_hot = find_hot_keys(right, keys)
    salt_columns = []
    if left_hot:
        right = _replicate_hot_keys(right, keys, left_hot, "_left_salt", left)
        left = _salt_hot_keys(left, keys, left_hot, "_left_salt")
        salt_columns.append("_left_salt")
    if right_hot:
        left = _replicate_hot_keys(left, keys, right_hot, "_right_salt", right)
        right = _salt_hot_keys(right, keys, right_hot, "_right_salt")
        salt_columns.append("_right_salt")
    return left.join(right, [*keys, *salt_columns]).drop(*salt_columns)


def prefilter_by_keys(
    stored: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the stored rows matching `keys_df`, ahead of a join or aggregation.

    If the keys can be broadcast, a semi join drops unmatched rows during the scan, so a small batch
    never causes a large table to be shuffled. Otherwise prefiltering would save nothing.
    """
    keys_df = keys_df.select(*keys)
    if _will_be_broadcast(stored) or not _will_be_broadcast(keys_df):
        return stored
    return stored.join(keys_df, list(keys), "left_semi")


def cluster_by(
    rows: DataFrame, keys: Sequence[str], *, sample_from: DataFrame
) -> DataFrame:
    """Repartition by key, salting hot keys across multiple partitions."""
    hot = find_hot_keys(sample_from, keys)
    if hot is None:
        return repartition_across_cores(rows, *keys)
    return repartition_across_cores(
        _salt_hot_keys(rows, keys, hot, "_salt"), *keys, "_salt"
    ).drop("_salt")
