import os
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException, PySparkException

from chronoshelf import prices
from chronoshelf.functions.instants import get_current_timestamp
from chronoshelf.schemas import KEYED_TABLE_SCHEMA
from chronoshelf.sources import tables
from chronoshelf.sources.batch_table import UpsertTable
from chronoshelf.sources.folder_table import CommitLog
from chronoshelf.sources.hadoop import Folder
from chronoshelf.workspace import materialize, removing_steps
from tests.support.frames import OPEN_END_DT, assert_same_rows, create_df, collect_rows


@pytest.fixture
def name(spark, workspace):
    table_name = workspace.table("kv")
    tables.create(spark, table_name, KEYED_TABLE_SCHEMA)
    tables.insert_values(spark, table_name, 1, "it's; \\")
    return table_name


def test_create_existing_table_raises_unless_if_absent(spark, name):
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        tables.create(spark, name, KEYED_TABLE_SCHEMA)
    tables.create(spark, name, "other DOUBLE", if_absent=True)
    assert_same_rows(tables.scan(spark, name), [(1, "it's; \\")])


@pytest.mark.parametrize(
    "suffix", ["; DROP TABLE t", " WHERE 1 = 0", " -- x", "`", "\n"]
)
def test_scan_rejects_sql_injection_in_table_name(spark, suffix):
    with pytest.raises(ValueError, match="Not a table name"):
        tables.scan(spark, "kv" + suffix)


def test_append_resolves_columns_by_position_and_enforces_length_limit(spark, name):
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        tables.append(
            name, create_df(spark, "a INT, b STRING", [(2, "fits"), (3, "eleven long")])
        )
    tables.append(name, create_df(spark, "val INT, id STRING", [(1, "again")]))
    assert_same_rows(tables.scan(spark, name), [(1, "it's; \\"), (1, "again")])


def test_replace_supports_self_referencing_query_and_preserves_column_types(
    spark, name
):
    for _ in range(2):
        tables.replace(name, tables.scan(spark, name).selectExpr("id + 1", "'new'"))
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        tables.replace(
            name, tables.scan(spark, name).selectExpr("id", "repeat(val, 4)")
        )
    assert_same_rows(tables.scan(spark, name), [(3, "new")])


def test_create_resolves_relative_location_like_spark_read(spark, workspace, small_dir):
    table_name = workspace.table("kv")
    location = os.path.relpath(f"{small_dir}/kv_rows.parquet")
    tables.create(spark, table_name, KEYED_TABLE_SCHEMA, location=location)
    assert (
        tables.scan(spark, table_name).count()
        == spark.read.parquet(location).count()
        > 0
    )


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark, workspace):
    table_name = workspace.table("history")
    tables.create(spark, table_name, prices.build_columns_ddl())
    started_at = datetime.fromisoformat(get_current_timestamp(spark))
    tables.insert(
        table_name, create_df(spark, "price INT, name STRING", [(1, "omitted")])
    )
    tables.insert(
        table_name, create_df(spark, "price INT, start_dt TIMESTAMP_NTZ", [(2, None)])
    )
    default_row, explicit_null_row = collect_rows(
        tables.scan(spark, table_name).orderBy("price")
    )
    assert (
        started_at
        <= default_row[2]
        <= datetime.fromisoformat(get_current_timestamp(spark))
    )
    assert (default_row[0], default_row[3]) == ("omitted", OPEN_END_DT)
    assert explicit_null_row == (None, 2, None, OPEN_END_DT)


def test_commit_log_rejects_second_commit_from_same_base(spark, workspace):
    writer_a, writer_b = (CommitLog(spark, workspace.folder("table")) for _ in range(2))
    base_commit = writer_b.latest()
    writer_a.add(writer_a.latest(), ["a"])
    with pytest.raises(FileExistsError):
        writer_b.add(base_commit, ["b"])
    assert writer_b.latest().parts == ["a"]


def test_compaction_preserves_upserts_and_deletes(spark, workspace):
    table = UpsertTable(spark, workspace.folder("table"), "key INT, value INT", ["key"])
    expected = {}
    for batch_id in range(17):
        changes = [
            (batch_id, batch_id, False),
            (-1, batch_id, False),
            (batch_id - 9, None, True),
        ]
        batch_rows = changes if batch_id > 8 else changes[:2]
        table.upsert(
            create_df(spark, "key INT, value INT, deleted BOOLEAN", batch_rows),
            batch_id,
        )
        expected |= {batch_id: batch_id, -1: batch_id}
        if batch_id > 8:
            del expected[batch_id - 9]
    assert len(table.commits.latest().parts) == 3
    assert_same_rows(table.read(), expected.items())


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_removing_steps_deletes_only_files_materialized_in_its_scope(spark):
    (outer_path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    with removing_steps():
        (inner_path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Folder(spark, outer_path).exists() and not Folder(spark, inner_path).exists()
