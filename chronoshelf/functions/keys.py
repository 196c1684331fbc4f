"""Expressions over key columns and sort orders."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def all_not_null(columns: Sequence[str]) -> Column:
    """Check that all columns are non-null. As in SQL, a key containing a null never matches."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def holds(condition: Column) -> Column:
    """Convert a condition to a non-null boolean, treating null as false."""
    return coalesce(condition, lit(False))


def nulls_last(*columns: Column | str) -> list[Column]:
    """Build struct fields that sort by `columns` with nulls last; structs default to nulls first."""
    return [
        key for column in map(as_column, columns) for key in (column.isNull(), column)
    ]
