"""Data skipping tests: scan cost should scale with the affected rows, not the table size."""

import re
from datetime import datetime, timedelta
from functools import partial

import pytest

from chronoshelf import prices
from chronoshelf.operators import scd2
from chronoshelf.prices import CHANGE_SCHEMA, PRICE_DIMENSION
from chronoshelf.schemas import INPUT_SCHEMAS
from chronoshelf.session import overriding
from chronoshelf.sources.history_tables import OutOfOrderHistory
from chronoshelf.streaming.keyed import KeyedTableJob
from chronoshelf.streaming.monitoring import RepricingSessionsJob
from chronoshelf.streaming.prices import PriceLookupJob, PriceHistoryJob
from tests.support.frames import assert_same_rows, create_df, get_physical_plan
from tests.support.scans import count_scanned_rows

ROWS, START = 240_000, datetime(2024, 1, 1)
END = START + timedelta(minutes=ROWS)
SKEWED_NAME_EXPR = "if(id % 2 = 0, 0, id % 1000)"
# The JVM interprets methods larger than this instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture(autouse=True)
def whole_paths_in_plans(spark):
    with overriding(spark, "spark.sql.maxMetadataStringLength", 1000):
        yield


def generate_change_log(spark, name_expr: str = "id % 1000"):
    """Generate one price change per minute, cycling through 1,000 products by default."""
    return spark.range(ROWS).selectExpr(
        "id AS seq",
        f"string({name_expr}) AS name",
        "int(id) AS price",
        f"TIMESTAMP_NTZ '{START}' + INTERVAL 60 SECONDS * id AS changed_at",
    )


@pytest.mark.parametrize(
    "job, table", [(PriceHistoryJob, "history"), (RepricingSessionsJob, "sessions")]
)
def test_single_late_change_does_not_trigger_full_state_scan(
    spark, workspace, job, table
):
    job = job(spark, workspace.folder("state"))
    job.process(generate_change_log(spark), 0)
    batch = [(-1, "7", 0, START - timedelta(days=9))]
    batch += [(ROWS + n, str(n), 0, END + timedelta(days=1)) for n in range(3)]
    process_batch = partial(job.process, create_df(spark, CHANGE_SCHEMA, batch), 1)
    scanned_rows = count_scanned_rows(spark, process_batch, f"/{table}/")
    # Expect one or two Parquet pages per key per file, in up to two scans.
    assert 0 < scanned_rows < ROWS / 5


def test_small_request_batch_scans_only_pages_with_requested_ids(spark, workspace):
    initial_df = spark.range(ROWS).selectExpr("id", "'a' AS val")
    job = KeyedTableJob(spark, workspace.folder("state"), initial_df)
    requests = [(1, "delete", 5, None, END), (2, "get_or_create", 6, "b", END)]
    batch_df = create_df(spark, INPUT_SCHEMAS["kv_requests"], requests)
    assert (
        0
        < count_scanned_rows(spark, partial(job.process, batch_df, 0), "/table/")
        < ROWS / 20
    )
    assert_same_rows(job.result().where("id IN (5, 6)"), [(6, "a")])


def test_recent_as_of_query_skips_old_versions_within_single_load(spark, workspace):
    table = prices.get_or_create_price_table(spark, workspace.table("prices"))
    table.append(
        scd2.build_history(generate_change_log(spark), PRICE_DIMENSION).coalesce(1)
    )
    recent_df = table.as_of(str(END - timedelta(days=2)))
    assert 0 < count_scanned_rows(spark, recent_df.count) < ROWS / 10
    assert recent_df.count() == 1000


def test_build_history_with_hot_key_scans_change_log_at_most_three_times(
    spark, workspace
):
    changes_df = workspace.store(
        "log", generate_change_log(spark, "if(id % 2 = 0, 0, id % 1000)")
    )

    def materialize_history():
        versions_df = scd2.build_history(changes_df, PRICE_DIMENSION)
        assert "_slice" in get_physical_plan(versions_df)
        versions_df.write.save(format="noop", mode="append")

    assert ROWS < count_scanned_rows(spark, materialize_history, "/log") <= 3 * ROWS


def test_scan_for_many_late_keys_stays_within_jit_method_size_limit(
    spark, workspace, capsys
):
    history = OutOfOrderHistory(
        spark, workspace.folder("history"), CHANGE_SCHEMA, PRICE_DIMENSION
    )
    history.splice(generate_change_log(spark), 0)
    late_df = create_df(
        spark,
        CHANGE_SCHEMA,
        [(-n, str(n), 0, END - timedelta(days=n)) for n in range(100)],
    )
    pruned_df = history.scan_touched(late_df, "changed_at")
    pruned_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES / 2
    filter_affected = partial(history.lasting_until, rows=late_df, at="changed_at")
    assert_same_rows(filter_affected(pruned_df), filter_affected(history.scan()))


def test_lookups_at_early_timestamps_skip_later_history(spark, workspace):
    job = PriceLookupJob(spark, workspace.folder("state"))
    changes_df = generate_change_log(spark, SKEWED_NAME_EXPR)
    lookups = [(n, str(n), START + timedelta(minutes=1000)) for n in (0, 1, 3)]
    lookups_df = create_df(
        spark, "lookup_id LONG, name STRING, asked_at TIMESTAMP_NTZ", lookups
    )
    job.process(job.combine(lookups_df.limit(0), changes_df), 0)
    process_batch = partial(
        job.process, job.combine(lookups_df, changes_df.limit(0)), 1
    )
    assert count_scanned_rows(spark, process_batch, "/steps/") < ROWS / 100
    assert_same_rows(job.result(), [(0, 998, 998), (1, 1, 1), (3, 3, 3)])


def test_single_change_sessions_are_excluded_by_predicate_pushdown(spark, workspace):
    job = RepricingSessionsJob(spark, workspace.folder("state"))
    for batch_id, minutes in enumerate([(20, 100, 101, 500), (0, 80)]):
        changes = [
            (minute, "tea", 1, START + timedelta(minutes=minute)) for minute in minutes
        ]
        job.process(create_df(spark, CHANGE_SCHEMA, changes), batch_id)
    assert "GreaterThan(changes,1)" in get_physical_plan(job.result())
    expected_sessions = [(START, 2), (START + timedelta(minutes=80), 3)]
    assert_same_rows(job.result().select("first_at", "changes"), expected_sessions)
