"""Helpers for creating DataFrames, collecting rows and comparing results."""

from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OPEN_END_DT = datetime(2999, 12, 31, 23, 59, 59)
SECOND = timedelta(seconds=1)


def create_df(spark, schema: str, rows) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(result) -> list[tuple]:
    return (
        _arrow_to_tuples(result.toArrow())
        if isinstance(result, DataFrame)
        else list(map(tuple, result))
    )


def read_table_rows(data_dir: str, table: str) -> list[tuple]:
    return _arrow_to_tuples(pq.read_table(f"{data_dir}/{table}.parquet"))


def format_timestamp(timestamp: datetime | None) -> str | None:
    return timestamp and timestamp.isoformat(" ", "microseconds").rstrip("0").rstrip(
        "."
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = Counter(collect_rows(actual))
    expected = Counter(collect_rows(expected))

    def sort_key(row):
        floats = [value for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    extra = sorted((actual - expected).elements(), key=sort_key)
    missing = sorted((expected - actual).elements(), key=sort_key)
    approx_missing = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in missing
    ]
    assert (
        extra == approx_missing
    ), f"{len(extra)} extra: {extra[:5]}, {len(missing)} missing: {missing[:5]}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
