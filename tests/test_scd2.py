from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chronoshelf.operators import scd2, temporal
from chronoshelf.operators.dimension import Dimension
from chronoshelf.prices import CHANGE_SCHEMA, PRICE_DIMENSION
from chronoshelf.schemas import PRICE_HISTORY_SCHEMA
from tests.support import one_by_one
from tests.support.frames import OPEN_END_DT, assert_same_rows, create_df, collect_rows


def at(time: str) -> datetime:
    return datetime.fromisoformat(f"2024-11-07 {time}")


CHANGES = [
    (1, "Чай", 500, at("18:00:00")),
    (2, "Кофе", 900, at("18:05:00")),
    (3, "Кофе", 950, at("18:05:00.25")),
    (4, "Чай", 550, at("18:10:48")),
    (5, "Чай", 550, at("18:20:00")),
    (6, None, 1, at("18:30:00")),
    (7, None, 2, at("18:31:00")),
]
VERSIONS = [
    ("Чай", 500, at("18:00:01"), at("18:10:48")),
    ("Чай", 550, at("18:10:49"), at("18:20:00")),
    ("Чай", 550, at("18:20:01"), OPEN_END_DT),
    ("Кофе", 900, at("18:05:01"), at("18:05:00.25")),
    ("Кофе", 950, at("18:05:01.25"), OPEN_END_DT),
    (None, 1, at("18:30:01"), OPEN_END_DT),
    (None, 2, at("18:31:01"), OPEN_END_DT),
]
CURRENT_PRICES = [("Чай", 550), ("Кофе", 950), (None, 1), (None, 2)]


def apply(spark, versions, changes):
    existing_df = create_df(spark, PRICE_HISTORY_SCHEMA, versions)
    changes_df = create_df(spark, CHANGE_SCHEMA, changes)
    history_df = scd2.apply(existing_df, changes_df, PRICE_DIMENSION)
    return collect_rows(history_df.drop("effect"))


@pytest.mark.parametrize("cut", [0, 2, 4, 6])
def test_history_is_independent_of_batch_boundaries(spark, cut):
    assert_same_rows(
        apply(spark, apply(spark, [], CHANGES[:cut]), CHANGES[cut:]), VERSIONS
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    calls=st.lists(
        st.tuples(
            st.sampled_from(["a", "A", "", None]),
            st.sampled_from([1, 2, None]),
            st.integers(0, 8).map(lambda n: at("00:00") + timedelta(seconds=n / 2)),
        ),
        min_size=10,
        max_size=40,
    ),
    cut=st.integers(0, 10),
)
def test_two_batches_match_sequential_reference(spark, calls, cut):
    changes = sorted(
        ((seq, *change) for seq, change in enumerate(calls)), key=lambda c: (c[3], c[0])
    )
    result = apply(spark, apply(spark, [], changes[:cut]), changes[cut:] * 2)
    assert_same_rows(result, one_by_one.apply_changes([], changes))


def test_change_closes_all_open_versions_of_its_key_and_no_others(spark):
    near_open_end_dt = datetime(2999, 12, 31)
    versions = [
        ("a", 1, None, OPEN_END_DT),
        ("a", 2, at("01:00"), OPEN_END_DT),
        ("a", 3, at("01:00"), near_open_end_dt),
    ]
    versions += [("a", 4, at("01:00"), None), ("A", 5, at("01:00"), OPEN_END_DT)]
    result = apply(spark, versions, [(1, "a", 6, at("02:00"))])
    end_by_price = {price: end for _, price, _, end in result}
    assert end_by_price == {
        1: at("02:00"),
        2: at("02:00"),
        3: near_open_end_dt,
        4: None,
        5: OPEN_END_DT,
        6: OPEN_END_DT,
    }


@pytest.mark.parametrize(
    "instant, expected",
    [
        ("2024-11-07 18:00:00", []),
        ("2024-11-07 18:05:01", [("Чай", 500)]),
        ("2024-11-07 18:10:48", [("Чай", 500), ("Кофе", 950)]),
        ("2024-11-07 18:10:48.5", [("Кофе", 950)]),
        ("2024-11-07 18:10:49", [("Чай", 550), ("Кофе", 950)]),
        ("2999-12-31 23:59:59", CURRENT_PRICES),
        ("3000-01-01 00:00:00", []),
        (None, []),
    ],
)
def test_as_of(spark, instant, expected):
    history_df = create_df(spark, PRICE_HISTORY_SCHEMA, VERSIONS)
    assert_same_rows(temporal.as_of(history_df, PRICE_DIMENSION, instant), expected)


def test_current(spark):
    assert_same_rows(
        temporal.current(
            create_df(spark, PRICE_HISTORY_SCHEMA, VERSIONS), PRICE_DIMENSION
        ),
        CURRENT_PRICES,
    )


def test_all_column_names_are_configurable(spark):
    stock_dim = Dimension(
        ("shop", "item"), ("units", "bin"), "counted", ("no",), start="lo", end="hi"
    )
    schema = (
        "no INT, shop INT, item STRING, units INT, bin STRING, counted TIMESTAMP_NTZ"
    )
    changes = [
        (n, 1, "x", 5, bin_name, at(f"0{n}:00"))
        for n, bin_name in enumerate([None, None, "b"])
    ]
    versions_df = scd2.build_history(
        create_df(spark, schema, changes), stock_dim, changed_only=True, numbered=True
    )
    assert_same_rows(
        versions_df.select("version_no", "bin", "lo", "hi"),
        [(1, None, at("00:00:01"), at("02:00")), (2, "b", at("02:00:01"), OPEN_END_DT)],
    )


def test_merge_snapshot_is_idempotent(spark):
    snapshot_df = create_df(
        spark, "name STRING, price INT", [("Чай", 600), ("Какао", None)]
    )
    history_df = create_df(spark, PRICE_HISTORY_SCHEMA, VERSIONS)
    first_merge_df = scd2.merge_snapshot(
        history_df, snapshot_df, PRICE_DIMENSION, "2025-01-01"
    )
    assert_same_rows(
        first_merge_df.where("effect <> 'kept'").select("name", "effect"),
        [
            ("Чай", "closed"),
            ("Чай", "opened"),
            ("Кофе", "retired"),
            ("Какао", "opened"),
        ],
    )
    existing_df = create_df(
        spark, PRICE_HISTORY_SCHEMA, collect_rows(first_merge_df.drop("effect"))
    )
    second_merge_df = scd2.merge_snapshot(
        existing_df, snapshot_df, PRICE_DIMENSION, "2025-02-01"
    )
    assert_same_rows(second_merge_df.drop("effect"), existing_df)


def test_backfill_of_late_change_matches_full_history(spark):
    incomplete_df = create_df(
        spark,
        PRICE_HISTORY_SCHEMA,
        one_by_one.apply_changes([], CHANGES[:3] + CHANGES[4:]),
    )
    result_df = scd2.backfill(
        incomplete_df,
        create_df(spark, CHANGE_SCHEMA, [CHANGES[3]] * 2),
        PRICE_DIMENSION,
    )
    assert_same_rows(result_df.drop("added"), VERSIONS)
