"""Test report edge cases on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from chronoshelf import plans
from tests.support import odd_tables
from tests.support.frames import OPEN_END_DT, SECOND, assert_same_rows

MICRO = timedelta(microseconds=1)
DAY = timedelta(days=1)
DAY_MICROS = DAY // MICRO
JAN, FEB, MAR, APR = (datetime(2024, month, 1) for month in (1, 2, 3, 4))


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name: str, expected: list[tuple], **tables: list[tuple]):
        assert_same_rows(
            plans.jobs()[job_name](spark, odd_tables.write(tables, tmp_path)), expected
        )

    return assert_job_output


def log(*changes: tuple) -> list[tuple]:
    """Build a change log with sequence numbers from 1 and a duplicate of the first row.

    Each change is (name, price, event time[, arrival time]); arrival time defaults to event time.
    """
    rows = [
        (seq, *change[:3], change[-1]) for seq, change in enumerate(changes, start=1)
    ]
    return rows + rows[:1]


def test_as_of_lookups_at_version_boundaries_and_in_gaps(check):
    history = [
        ("tea", 1, JAN, FEB),
        *[("tea", None, FEB + SECOND, OPEN_END_DT)] * 2,
        (None, 9, JAN, OPEN_END_DT),
    ]
    timestamps = [
        " 2024-02-01 ",
        "2024-02-01T00:00:00.5",
        "2024-02-01 00:00:01",
        "2024-02-30",
        None,
    ]
    lookups = [(n, "tea", ts, APR) for n, ts in enumerate(timestamps)] + [
        (5, None, timestamps[0], APR)
    ]
    expected = [(0, "priced", 1), (1, "no_version", None), *[(2, "priced", None)] * 2]
    expected += [
        (3, "bad_instant", None),
        (4, "bad_instant", None),
        (5, "no_version", None),
    ]
    check("price_lookups_as_of", expected, price_history=history, price_lookups=lookups)


def test_prices_as_known_at_reporting_cutoff(check):
    cutoff = datetime(2025, 3, 1)
    changes = log(
        ("tea", 1, JAN, cutoff),
        ("tea", 2, cutoff - SECOND, cutoff + MICRO),
        ("tea", 3, cutoff - SECOND + MICRO, cutoff),
        ("jam", None, JAN, cutoff + MICRO),
        ("oil", None, JAN, JAN),
        ("oil", None, JAN, cutoff + DAY),
    )
    expected = [("tea", 1, 1, 2, 2, True), ("jam", None, None, 4, None, True)]
    check(
        "prices_as_known",
        [*expected, ("oil", 5, None, 6, None, False)],
        price_changes=changes,
    )


def test_price_diff_between_two_timestamps(check):
    from_ts = datetime(2024, 6, 30, 23, 59, 59)
    to_ts = datetime(2024, 11, 7, 18, 10, 48)
    history = [
        ("gone", None, JAN, from_ts),
        ("new", None, to_ts, OPEN_END_DT),
        ("same", None, JAN, OPEN_END_DT),
    ]
    history += [
        ("tea", 9, JAN, OPEN_END_DT),
        ("tea", 3, to_ts, to_ts),
        ("tea", None, to_ts, to_ts),
        ("x", 1, JAN, None),
    ]
    expected = [("gone", "removed", None, None), ("new", "added", None, None)]
    expected += [("tea", "repriced", 9, 3)]
    check("price_diff_between_instants", expected, price_history=history)


def test_half_open_history_drops_versions_that_were_never_valid(check):
    history = [("tea", 1, JAN, FEB)] * 2 + [
        ("tea", 2, FEB + SECOND, FEB),
        (None, 1, JAN, FEB),
    ]
    history += [
        ("tea", None, FEB + SECOND, OPEN_END_DT),
        ("tea", 3, FEB + SECOND, OPEN_END_DT),
    ]
    expected = [
        ("tea", 1, 1, "2024-01-01 00:00:00", "2024-02-01 00:00:01", False),
        ("tea", 2, 3, "2024-02-01 00:00:01", None, True),
        ("tea", 3, None, "2024-02-01 00:00:01", None, True),
    ]
    check("price_history_half_open", expected, price_history=history)


def test_keyed_row_history_tracks_inserts_and_deletes(check):
    operations = [
        ("get_or_create", 1, "no"),
        ("delete", 1, None),
        ("get_or_create", 1, "x" * 11),
    ]
    operations += [
        ("get_or_create", 1, "b" + " " * 12),
        ("delete", None, None),
        ("delete", 1, None),
    ]
    requests = [
        (seq, *operation, JAN) for seq, operation in enumerate(operations, start=1)
    ] * 2
    expected = [
        *[(1, "a", None, None, 2, JAN)] * 2,
        (None, "n", None, None, None, None),
    ]
    expected += [(1, "b" + " " * 9, 4, JAN, 6, JAN)]
    kv_rows = [(1, "a"), (1, "a"), (None, "n")]
    check("keyed_row_history", expected, kv_rows=kv_rows, kv_requests=requests)


def test_dedupe_keeps_most_frequent_value_per_id(check):
    kv_rows = [
        (1, "a"),
        (1, "B"),
        *[(1, None)] * 3,
        (2, None),
        (3, ""),
        *[(3, " ")] * 2,
    ]
    kv_rows += [(None, "x")]
    check(
        "keyed_table_dedupe",
        [(1, "B", 5, 2), (2, None, 1, 0), (3, " ", 3, 2)],
        kv_rows=kv_rows,
    )


def test_sheet_and_table_are_reconciled_after_type_conversion(check):
    raw_rows = [
        (" -2.5 ", "a"),
        ("", None),
        ("1", ""),
        ("2147483647.5", "a"),
        ("5", "b"),
        ("+5", "b"),
    ]
    sheet_rows = [(row_id, *row) for row_id, row in enumerate(raw_rows)]
    kv_rows = [(-3, "a"), (None, None), (1, None), (5, "b")]
    expected = [(1, None, 1, 0), (1, "", 0, 1), (5, "b", 1, 2)]
    check("sheet_table_reconcile", expected, sheet_rows=sheet_rows, kv_rows=kv_rows)


def test_catalog_sync_uses_latest_open_ended_price(check):
    history = [
        ("tea", 9, None, OPEN_END_DT),
        ("tea", 2, FEB, OPEN_END_DT),
        ("tea", 3, FEB, OPEN_END_DT),
    ]
    history += [
        ("tea", None, MAR, OPEN_END_DT),
        ("jam", 5, JAN, OPEN_END_DT - SECOND),
        (None, 7, JAN, OPEN_END_DT),
    ]
    products = [
        (1, 1, "tea", 3),
        (1, 1, "tea", None),
        (2, 1, "jam", 4),
        (3, 1, None, 1),
    ]
    outcomes = [(3, "same"), (3, "updated"), (4, "no_current"), (1, "no_current")]
    expected = [(*product, *outcome) for product, outcome in zip(products, outcomes)]
    check("catalog_price_sync", expected, price_history=history, products=products)


def test_table_profile_reports_column_statistics(check):
    expected = [("kv_rows", "id", 4, 3, 1, 1, None), ("kv_rows", "val", 4, 0, 3, 2, 2)]
    expected += [
        ("products", name, 1, 1, 0, 0, None) for name in ("id", "category_id", "title")
    ]
    expected += [("products", "price", 1, 0, 1, 1, None)]
    columns = ("name", "price", "start_dt", "end_dt")
    expected += [("price_history", name, 0, 0, 0, 0, None) for name in columns]
    kv_rows = [(1, ""), (None, ""), (None, " "), (None, "😀😀")]
    check("table_profile", expected, kv_rows=kv_rows, products=[(None, None, None, 0)])


def test_change_feed_health_reports_daily_metrics(check):
    changes = log(
        ("tea", 1, FEB + SECOND, FEB),
        (None, 1, FEB + DAY, FEB),
        ("tea", None, FEB, FEB + DAY),
        ("tea", 2, FEB + SECOND, FEB + DAY),
        (None, 1, FEB + SECOND, FEB + DAY),
    )
    expected = [
        (FEB.date(), 3, 2, 1, 0, -1_000_000),
        (date(2024, 2, 2), 3, 3, 2, 1, DAY_MICROS),
    ]
    check("change_feed_health", expected, price_changes=changes)


def test_price_summary_distinguishes_null_category_from_grand_total(check):
    products = [
        *[(1, 1, "a", -1)] * 2,
        (1, 1, "b", 2),
        (2, None, "c", 8),
        (3, 2, "d", None),
    ]
    expected = [(False, 1, 2, 2, -1, 2, 0.5, 0.5), (False, None, 1, 1, 8, 8, 8.0, 8.0)]
    expected += [
        (False, 2, 1, 0, None, None, None, None),
        (True, None, 4, 3, -1, 8, 3.0, 2.0),
    ]
    check("category_price_summary", expected, products=products)


def test_chained_index_uses_only_products_priced_at_both_month_ends(check):
    history = [
        ("tea", 1, JAN, FEB - SECOND),
        ("tea", 8, FEB, MAR - SECOND),
        ("tea", 0, MAR, OPEN_END_DT),
    ]
    history += [
        ("jam", 2, JAN, FEB),
        ("jam", 1, FEB, MAR),
        ("jam", 3, APR - SECOND, APR),
    ]
    products = [
        (1, 5, "tea", 0),
        (1, 7, "tea", 0),
        (2, 5, "jam", 0),
        (3, None, "oil", 0),
    ]
    expected = [
        (5, date(2024, 2, 29), 2, 2.0, 200.0),
        (5, date(2024, 3, 31), 1, 3.0, 600.0),
    ]
    history += [("oil", 1, JAN, OPEN_END_DT)]
    check("category_price_index", expected, price_history=history, products=products)


def test_monthly_average_price_is_time_weighted(check):
    history = [("tea", 10, FEB - DAY, FEB + DAY)] * 2 + [("tea", 2, FEB, FEB + 3 * DAY)]
    history += [
        ("tea", 99, MAR, FEB),
        ("tea", 98, FEB, FEB),
        ("jam", 1, JAN - DAY, JAN),
    ]
    expected = [("tea", JAN.date(), DAY_MICROS, 10.0, 10, 10)]
    expected += [("tea", FEB.date(), 4 * DAY_MICROS, 4.0, 2, 10)]
    check("monthly_time_weighted_price", expected, price_history=history)


def test_daily_bars_break_ties_by_sequence_number(check):
    day_end = FEB - MICRO
    changes = log(
        *(
            ("tea", *c)
            for c in [(5, day_end), (-1, day_end), (3, day_end - SECOND), (7, FEB)]
        )
    )
    expected = [
        ("tea", day_end.date(), 3, 5, -1, -1, 3),
        ("tea", FEB.date(), 7, 7, 7, 7, 1),
    ]
    check(
        "daily_price_bars",
        expected,
        price_changes=[*changes, (9, "tea", None, FEB, FEB)],
    )


def test_lowest_prior_price_includes_price_effective_at_window_start(check):
    window_end = FEB + 30 * DAY
    price_events = [
        (1, JAN),
        (5, FEB),
        (4, window_end),
        (3, window_end),
        (2, window_end + MICRO),
        (0, FEB + DAY),
    ]
    expected = [
        (1, 1, None, False),
        (2, 5, 1, False),
        (3, 4, 1, False),
        (4, 3, 1, False),
    ]
    changes = log(*(("tea", *event) for event in price_events))
    check(
        "lowest_price_prior_30_days",
        [*expected, (5, 2, 3, True)],
        price_changes=changes,
    )


def test_top_movers_rank_by_change_magnitude_then_name(check):
    last_prices = {"Z": 15, **dict.fromkeys("abcdefghij", 5), "y": 30, "still": 10}
    changes = log(
        *((name, 10, JAN) for name in last_prices),
        *((*change, JAN) for change in last_prices.items()),
    )
    expected = [(1, 1, "y", 10, 30, 2.0), (1, 2, "Z", 10, 15, 0.5)]
    expected += [
        (1, rank, name, 10, 5, -0.5) for rank, name in enumerate("abcdefgh", start=3)
    ]
    products = [(0, 2 if name == "still" else 1, name, 0) for name in last_prices]
    check("top_movers_by_category", expected, price_changes=changes, products=products)


def test_temporary_cut_requires_10_percent_drop_reverted_within_30_days(check):
    deadline = FEB + 30 * DAY

    def build_price_cut(name, cut_price, restored_price, restored_at):
        return (
            (name, 100, JAN),
            (name, cut_price, FEB),
            (name, cut_price, MAR),
            (name, restored_price, restored_at),
        )

    changes = log(
        *build_price_cut("tea", 90, 100, deadline),
        *build_price_cut("slight", 91, 100, deadline),
        *build_price_cut("lasting", 90, 99, deadline),
        *build_price_cut("slow", 90, 100, deadline + MICRO),
    )
    check(
        "temporary_price_cuts",
        [(2, "tea", 100, 90, FEB, deadline)],
        price_changes=changes,
    )


def test_outliers_require_5x_deviation_from_median_and_at_least_5_prices(check):
    prices = [("tea", price) for price in (50, 49, 11, 9, 3, 2, 0)]
    prices += [("jam", price) for price in (1, 1, 1, 500, -1)]
    expected = [(1, "tea", 50, 10.0, "high"), (6, "tea", 2, 10.0, "low")]
    expected += [(7, "tea", 0, 10.0, "low")]
    check(
        "price_outliers",
        expected,
        price_changes=log(*((*price, JAN) for price in prices)),
    )


def test_name_variants_match_after_normalization_but_homoglyphs_do_not(check):
    decomposed = " cafe\u0301\xa0\tx"
    composed = "Caf\xe9 x"
    cyrillic = "\u0441af\xe9 x"
    changes = log(*((name, 1, JAN) for name in (composed, decomposed, cyrillic, None)))
    expected = [(name, "caf\xe9 x", 1, decomposed) for name in (composed, decomposed)]
    check("name_variants", expected, price_changes=changes)
