"""Bulk row mutations. Each function returns the table's new state.

Tables are multisets of rows: keys need not be unique, and a key containing a null never matches.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from chronoshelf.functions.keys import all_not_null, holds, nulls_last
from chronoshelf.operators.skew import lookup_join, prefilter_by_keys


def _other_columns(rows: DataFrame, excluded_cols: Sequence[str]) -> list[str]:
    return [name for name in rows.columns if name not in excluded_cols]


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    row = agg_func(struct(*_other_columns(rows, keys)), struct(*order_by))
    return (
        rows.groupBy(*keys)
        .agg(row.alias("_row"))
        .select(*keys, "_row.*")
        .select(rows.columns)
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _deduplicate_by_key(rows, keys, order_by, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _deduplicate_by_key(rows, keys, order_by, max_by)


def _filter_new_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in the table. `rows` must have unique keys."""
    return rows.join(
        prefilter_by_keys(table.select(*keys), rows, keys).distinct(),
        list(keys),
        "left_anti",
    )


def update_where(
    table: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    flag: str | None = None,
) -> DataFrame:
    """Update matching rows. As in SQL UPDATE, all expressions are evaluated on the original row.

    `flag` names an optional boolean column that marks the matched rows.
    """
    columns = {
        name: when(condition, expr).otherwise(col(name))
        for name, expr in assignments.items()
    }
    return table.withColumns(columns | ({flag: holds(condition)} if flag else {}))


def delete_by_key(
    table: DataFrame, deletes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete every row whose key appears in `deletes`."""
    delete_keys = deletes.select(*keys).distinct()
    return lookup_join(table, delete_keys, keys, "left_anti").select(table.columns)


def lookup_first(
    table: DataFrame, requests: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join each request to its first matching row (by value, nulls last) and add `found`."""
    value_cols = _other_columns(table, keys)
    min_row = F.min(struct(*nulls_last(*value_cols)))
    first_rows = (
        prefilter_by_keys(table, requests, keys)
        .groupBy(*keys)
        .agg(min_row.alias("_row"))
    )
    return lookup_join(requests, first_rows, keys, "left").select(
        *requests.columns,
        col("_row").isNotNull().alias("found"),
        *(col("_row")[name].alias(name) for name in value_cols),
    )


def get_or_create(
    table: DataFrame, requests: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Insert the first request for each key not in the table, leaving existing rows unchanged.

    Null keys never match, so every distinct request with a null key inserts a row. Inserted rows
    keep their `order_by` columns, which are null for existing rows.
    """
    requests = requests.select(*table.columns, *order_by)
    first_requests = first_per_key(requests.where(all_not_null(keys)), keys, order_by)
    new_rows = _filter_new_keys(first_requests, table, keys)
    null_key_rows = requests.where(~all_not_null(keys)).distinct()
    return table.unionByName(
        new_rows.unionByName(null_key_rows), allowMissingColumns=True
    )


def upsert(
    table: DataFrame, updates: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply the latest update per key to all matching rows, or insert it if none match.

    Updates with a null key are always inserted. `effect` is kept, updated or inserted.
    """
    value_cols = _other_columns(table, keys)
    updates = updates.select(*table.columns, *order_by)
    latest_updates = last_per_key(updates.where(all_not_null(keys)), keys, order_by)
    new_values = latest_updates.select(*keys, struct(*value_cols).alias("_new"))
    existing_rows = update_where(
        lookup_join(table, new_values, keys, "left").withColumn("effect", lit("kept")),
        col("_new") != struct(*value_cols),
        {name: col("_new")[name] for name in value_cols} | {"effect": lit("updated")},
    )
    inserted_rows = (
        _filter_new_keys(latest_updates, table, keys)
        .unionByName(updates.where(~all_not_null(keys)))
        .withColumn("effect", lit("inserted"))
    )
    output_cols = [*table.columns, "effect"]
    return existing_rows.select(output_cols).unionByName(
        inserted_rows.select(output_cols)
    )


def reconcile(**sources: DataFrame) -> DataFrame:
    """Return rows whose counts differ between sources, with a `<source>_count` column for each.

    Comparison is null-safe. Uses one aggregation over all sources instead of a full outer join.
    """
    (first_name, first_source), *other_sources = sources.items()
    tagged = first_source.withColumn("_side", lit(first_name))
    for name, rows in other_sources:
        tagged = tagged.unionByName(rows.withColumn("_side", lit(name)))
    counts = {f"{name}_count": count_if(col("_side") == name) for name in sources}
    return (
        tagged.groupBy(first_source.columns)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .where(least(*counts) != greatest(*counts))
    )


def keep_most_frequent(
    table: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the most frequent non-null value per key, breaking ties by the smallest value.

    `row_count` and `distinct_vals` show how many rows were merged and whether values conflicted.
    """
    sort_key = struct(col(value_col).isNull(), -col("count"), value_col)
    return (
        table.groupBy(*keys, value_col)
        .count()
        .groupBy(*keys)
        .agg(
            F.min(sort_key)[value_col].alias(value_col),
            F.sum("count").alias("row_count"),
            F.count(value_col).alias("distinct_vals"),
        )
    )
