"""Price history tests, run against the Derby database embedded in the local Spark session."""

from datetime import datetime

import pytest

from chronoshelf.prices import CHANGE_SCHEMA, get_or_create_database_price_table
from chronoshelf.schemas import PRICE_HISTORY_SCHEMA
from chronoshelf.sources.database import Database
from tests.support import one_by_one
from tests.support.frames import OPEN_END_DT, assert_same_rows, create_df

JANUARY, MARCH, MAY, JULY = (datetime(2024, month, 15) for month in (1, 3, 5, 7))
NAMES = ["tea", "tea", "tea ", "Tea", "", None, "я" * 40_000]
EXISTING_VERSIONS = [(name, 1, JANUARY, OPEN_END_DT) for name in NAMES] + [
    ("tea", None, None, None)
]


@pytest.fixture
def table(spark, workspace):
    table = get_or_create_database_price_table(spark, workspace.unique("prices"))
    table.replace(create_df(spark, PRICE_HISTORY_SCHEMA, EXISTING_VERSIONS))
    return table


def test_changes_close_only_exact_name_matches_and_commit_atomically(
    spark, table, monkeypatch
):
    changes = [
        (n, name, n, MARCH)
        for n, name in enumerate(["tea", "tea", None, NAMES[-1], "new"])
    ]
    original_commit = Database.commit

    def commit_with_failing_last_statement(self, *statements):
        original_commit(self, *statements, (statements[0][0], -1))

    with monkeypatch.context() as patch:
        patch.setattr(Database, "commit", commit_with_failing_last_statement)
        with pytest.raises(RuntimeError, match="unchanged"):
            table.apply(create_df(spark, CHANGE_SCHEMA, changes))
        with pytest.raises(RuntimeError, match="unchanged"):
            table.replace(create_df(spark, PRICE_HISTORY_SCHEMA, []))
    assert_same_rows(table.versions(), EXISTING_VERSIONS)

    table.apply(create_df(spark, CHANGE_SCHEMA, changes))
    assert_same_rows(
        table.versions(), one_by_one.apply_changes(EXISTING_VERSIONS, changes)
    )


def test_timestamps_in_dst_gap_round_trip_regardless_of_jvm_time_zone(spark, table):
    time_zone_class = spark._jvm.java.util.TimeZone
    original_zone = time_zone_class.getDefault()
    gap_ts = datetime(2024, 3, 10, 2, 30, 59, 999_999)
    versions = [
        ("tea", 1, gap_ts, OPEN_END_DT),
        ("old", 2, datetime(1001, 1, 1, 0, 0, 0, 1), gap_ts),
    ]
    time_zone_class.setDefault(time_zone_class.getTimeZone("America/New_York"))
    try:
        table.replace(create_df(spark, PRICE_HISTORY_SCHEMA, versions))
        assert_same_rows(table.versions(), versions)
    finally:
        time_zone_class.setDefault(original_zone)
