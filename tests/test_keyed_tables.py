from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, concat

from chronoshelf import keyed
from chronoshelf.operators import conform, mutations
from chronoshelf.schemas import INPUT_SCHEMAS, KEYED_TABLE_SCHEMA
from chronoshelf.sources import tables
from tests.support import one_by_one
from tests.support.frames import assert_same_rows, create_df
from tests.support.job_runs import parametrize_job_runs

EXISTING_ROWS = [(1, "A"), (1, "B"), (2, None), (None, "N")]


@pytest.fixture
def table(spark):
    return create_df(spark, INPUT_SCHEMAS["kv_rows"], EXISTING_ROWS)


@pytest.fixture
def asked(spark):
    return create_df(spark, "id BIGINT", [(1,), (1,), (9,), (None,)])


def test_lookup_returns_one_row_per_request_and_never_matches_null_keys(table, asked):
    assert_same_rows(
        mutations.lookup_first(table, asked, ["id"]),
        [(1, True, "A"), (1, True, "A"), (9, False, None), (None, False, None)],
    )


def test_delete_removes_all_matching_rows_and_keeps_null_keys(table, asked):
    assert_same_rows(mutations.delete_by_key(table, asked, ["id"]), EXISTING_ROWS[2:])


def test_get_or_create_inserts_first_request_per_new_key(spark, table):
    requests = enumerate([(2, "x"), (7, "p"), (7, "q"), (None, "u"), (None, "v")])
    requests_df = create_df(
        spark, "id BIGINT, val STRING, seq INT", [(*row, seq) for seq, row in requests]
    )
    result_df = mutations.get_or_create(table, requests_df, ["id"], ["seq"]).drop("seq")
    assert_same_rows(result_df, [*EXISTING_ROWS, (7, "p"), (None, "u"), (None, "v")])


def test_small_request_batch_against_table_too_large_to_broadcast(spark):
    target_df = spark.range(2_000_000).selectExpr("id DIV 2 AS id", "'stored' AS val")
    ops = enumerate([("get_or_create", 5), ("get_or_create", -1), ("delete", 6)])
    requests = [(seq, op, key, "new", datetime(2025, 1, 1)) for seq, (op, key) in ops]
    requests_df = keyed.validate_requests(
        create_df(spark, INPUT_SCHEMAS["kv_requests"], requests)
    )

    outcomes_df = keyed.REQUESTS.outcomes(target_df, requests_df).select(
        "outcome", "rows_before"
    )
    assert_same_rows(outcomes_df, [("found", 2), ("created", 0), ("deleted", 2)])
    created_df = mutations.get_or_create(target_df, requests_df, ["id"], ["seq"]).where(
        "seq IS NOT NULL"
    )
    assert_same_rows(created_df, [(-1, "new", 1)])
    lookup_df = mutations.lookup_first(target_df, requests_df.select("id"), ["id"])
    assert_same_rows(
        lookup_df, [(5, True, "stored"), (-1, False, None), (6, True, "stored")]
    )


def test_update_uses_original_values_and_skips_null_conditions(table):
    assignments = {"id": col("id") + 10, "val": concat("val", "id")}
    result_df = mutations.update_where(table, col("id") == 1, assignments)
    assert_same_rows(result_df, [(11, "A1"), (11, "B1"), *EXISTING_ROWS[2:]])


def test_all_short_request_sequences_match_sequential_reference(spark, workspace):
    ops = [
        (op, val)
        for op in ("insert", "get_or_create")
        for val in ("fits", "eleven long")
    ]
    ops += [("delete", None), ("select", None)]
    existing_rows, requests = [], []
    for key, (num_copies, *sequence) in enumerate(product((0, 2), ops, ops, ops)):
        existing_rows += [(key, "stored")] * num_copies
        for step, (op, val) in enumerate([*sequence, ("select", None)]):
            requests.append((-len(requests), op, key, val, datetime(2025, 1, 1 + step)))
    expected_rows, expected_outcomes = one_by_one.apply_requests(
        existing_rows, requests
    )
    target_df = create_df(spark, INPUT_SCHEMAS["kv_rows"], existing_rows)
    requests_df = create_df(spark, INPUT_SCHEMAS["kv_requests"], requests)

    result_df = keyed.REQUESTS.outcomes(target_df, keyed.validate_requests(requests_df))
    assert_same_rows(
        result_df.select("seq", "outcome", "rows_before"), expected_outcomes
    )

    table_name = workspace.table("kv")
    tables.replace(table_name, target_df)
    assert_same_rows(
        keyed.run_requests(table_name, requests_df, workspace.folder("failed")),
        expected_rows,
    )
    assert_same_rows(
        spark.read.parquet(workspace.folder("failed")).select("seq"),
        [(seq,) for seq, outcome, _ in expected_outcomes if outcome == "failed"],
    )


@parametrize_job_runs("request_outcomes")
def test_long_request_log_outcomes_match_sequential_reference(run):
    existing_rows = run.input("kv_rows")
    requests = run.input("kv_requests")
    _, expected_outcomes = one_by_one.apply_requests(existing_rows, requests)
    assert_same_rows(run.rows, expected_outcomes)


def test_conform_casts_strings_with_database_semantics(spark):
    cases = [
        ("7.6", "ж" * 10, 8, "ж" * 10, None, None),
        (" -2.5 ", "ten letter   ", -3, "ten letter", None, None),
        ("", "", None, "", None, None),
        ("3000000000", "eleven long", None, None, "out_of_range", "too_long"),
        ("1e3", None, None, None, "not_a_number", None),
    ]
    input_df = create_df(spark, "id STRING, val STRING", [case[:2] for case in cases])
    assert_same_rows(
        conform.conform(input_df, keyed.TEXT_LOAD_TYPES), [case[2:] for case in cases]
    )


def test_split_preserves_raw_values_of_rejected_rows(spark):
    valid_df, rejected_df = conform.split(
        create_df(spark, "day STRING", [("2024-02-29",), ("soon",)]), "day DATE"
    )
    assert_same_rows(valid_df, [(datetime(2024, 2, 29).date(),)])
    assert_same_rows(rejected_df, [("soon", "wrong_type")])


def test_strict_load_is_atomic(spark, workspace):
    table_name = workspace.table("kv")
    tables.create(spark, table_name, KEYED_TABLE_SCHEMA)

    def load_rows(*rows):
        tables.cast_and_append(
            table_name,
            create_df(spark, "id STRING, val STRING", rows),
            keyed.TEXT_LOAD_TYPES,
        )

    with pytest.raises(conform.ConformanceError, match="not_a_number"):
        load_rows(("1", "fine"), ("x", "fine"))
    load_rows(("8", "fine"))
    assert_same_rows(tables.scan(spark, table_name), [(8, "fine")])
