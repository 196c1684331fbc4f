"""Row helpers that avoid name collisions between input columns and an operator's own columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    max_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

ROW_COLUMN = "row"
# At a few numeric fields per key, this gives a hash table of about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000


def pack_row(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest all input columns in the `row` struct and add the working columns alongside it."""
    aliased = (column.alias(name) for name, column in working_columns.items())
    return rows.select(struct("*").alias(ROW_COLUMN), *aliased)


def unpack_row(rows: DataFrame, *added: str) -> DataFrame:
    """Restore the input columns and append `added` columns, replacing any with the same name."""
    input_names = (
        name
        for name in rows.schema[ROW_COLUMN].dataType.names
        if name.lower() not in added
    )
    return rows.select(
        *(col(ROW_COLUMN)[name].alias(name) for name in input_names), *added
    )


def uniform(*values: Column | str) -> Column:
    """Hash the values to a uniform number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def exclude_keys(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `docs` on a short key against a materialized, single-column table of keys.

    The keys are counted and, up to `MAX_BROADCAST_KEYS`, broadcast to avoid shuffling the text.
    """
    excluded_keys = excluded_keys.toDF("key")
    if excluded_keys.count() <= MAX_BROADCAST_KEYS:
        excluded_keys = broadcast(excluded_keys)
    return unpack_row(pack_row(docs, key=key).join(excluded_keys, "key", "left_anti"))


def deduplicate_by_id(docs: DataFrame, id: str, text: str) -> DataFrame:
    """Keep the row whose text sorts last for each ID, plus all rows with a null ID.

    Text is shuffled only if there are duplicate IDs.
    """
    docs_with_id = docs.where(col(id).isNotNull())
    if (
        docs_with_id.groupBy(col(id).alias("id"))
        .count()
        .where(col("count") > 1)
        .isEmpty()
    ):
        return docs
    rank = struct(col(text), xxhash64(struct("*").cast("string")))
    rows = pack_row(docs_with_id, id=col(id), rank=rank)
    deduplicated = rows.groupBy("id").agg(max_by(ROW_COLUMN, "rank").alias(ROW_COLUMN))
    return unpack_row(deduplicated).union(docs.where(col(id).isNull()))
