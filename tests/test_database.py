"""JDBC read and write tests, run against the Derby database embedded in the local Spark session."""

import re
import uuid
from dataclasses import replace
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from chronoshelf.schemas import INPUT_SCHEMAS, KEYED_TABLE_SCHEMA, PRICE_HISTORY_SCHEMA
from chronoshelf.sources.database import Database
from tests.support.frames import OPEN_END_DT, assert_same_rows, create_df, collect_rows

ROWS = [
    (1, "a"),
    (1, "a"),
    (1, "a "),
    (-7, ""),
    (2**62, "😀" * 10),
    (None, "n"),
    (None, None),
]


@pytest.fixture
def database(spark):
    return Database.configured(spark)


@pytest.fixture
def table(spark, database):
    name = f"kv_{uuid.uuid4().hex}"
    database.create_table(name, KEYED_TABLE_SCHEMA)
    database.append(name, create_df(spark, "first BIGINT, second STRING", ROWS))
    return name


@pytest.mark.parametrize("connections", [1, 5])
def test_partitioned_read_returns_each_row_exactly_once(database, table, connections):
    result_df = replace(database, connections=connections).read(
        table, split_by=["id", "val"]
    )
    assert result_df.dtypes == [("id", "bigint"), ("val", "string")]
    assert_same_rows(result_df, ROWS)


def test_read_partitions_by_id_range_and_splits_hot_key_by_next_column(spark, database):
    name = f"skewed_{uuid.uuid4().hex}"
    schema = "id BIGINT, other BIGINT"
    df = create_df(
        spark, schema, [((7, None, n - 3000)[n % 3], n) for n in range(6000)]
    )
    database.create_table(name, schema, indexed=["id"])
    database.append(name, df)
    predicates = replace(database, connections=8).split(name, df.schema.fields)
    assert all(
        re.fullmatch(r'("id"|"other"|[ \dA-Z<=>-])+', predicate)
        for predicate in predicates
    )
    (sizes,) = collect_rows(
        df.selectExpr([f"count_if({p})".replace('"', "") for p in predicates])
    )
    assert sum(sizes) == 6000 and max(sizes) < 1.5 * 6000 / 8
    assert_same_rows(database.read(name, ["id", "other"]), df)


def test_create_existing_table_fails_without_if_absent(database, table):
    database.create_table(table, "other INT", if_absent=True)
    assert_same_rows(database.read(table, ["id"]), ROWS)
    with pytest.raises(Py4JJavaError, match="already exists"):
        database.create_table(table, KEYED_TABLE_SCHEMA)


def test_append_with_invalid_row_leaves_table_unchanged(spark, database, table):
    df = create_df(
        spark, INPUT_SCHEMAS["kv_rows"], [(5, "fits")] * 20 + [(6, "x" * 50)]
    )
    with pytest.raises(Py4JJavaError, match="truncation"):
        database.append(table, df)
    assert_same_rows(database.read(table, ["id"]), ROWS)


def test_task_retry_does_not_append_duplicates(spark, database, table, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    pending_retries = [True]

    def duplicate_first_write(*args):
        original_jdbc(*args)
        if pending_retries and pending_retries.pop():
            original_jdbc(*args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database.append(table, create_df(spark, INPUT_SCHEMAS["kv_rows"], [(5, "once")]))
    assert not pending_retries
    assert_same_rows(database.read(table, ["id"]), [*ROWS, (5, "once")])


def test_append_aborts_when_zombie_task_writes_after_staging_validation(
    spark, database, table, monkeypatch
):
    original_stage = Database._stage

    def stage_with_late_write(self, df, expected, staging_table):
        original_stage(self, df, expected, staging_table)
        df.write.jdbc(self.url, staging_table, "append")

    monkeypatch.setattr(Database, "_stage", stage_with_late_write)
    with pytest.raises(RuntimeError, match="unchanged"):
        database.append(
            table, create_df(spark, INPUT_SCHEMAS["kv_rows"], [(5, "twice")])
        )
    assert_same_rows(database.read(table, ["id"]), ROWS)


def test_history_round_trip_preserves_long_names_and_timestamp_precision(
    spark, database
):
    name = f"history_{uuid.uuid4().hex}"
    versions = [
        ("я" * 40_000, 1, datetime(2024, 11, 7, 18, 10, 48, 1), OPEN_END_DT),
        (None,) * 4,
    ]
    database.create_table(name, PRICE_HISTORY_SCHEMA)
    database.append(name, create_df(spark, PRICE_HISTORY_SCHEMA, versions))
    assert_same_rows(database.read(name, ["price"]), versions)


def test_string_comparison_is_exact_without_predicate_pushdown(database, table):
    assert (
        database.read(table, ["id"], push_filters=False).where("val = 'a'").count() == 2
    )
