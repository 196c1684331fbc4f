from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from chronoshelf import prices, restart
from chronoshelf.functions.instants import get_current_timestamp
from chronoshelf.plans.history_loads import clock_stamped_price_update
from chronoshelf.prices import CHANGE_SCHEMA, PRICE_DIMENSION
from chronoshelf.schemas import PRICE_HISTORY_SCHEMA
from chronoshelf.sources import tables
from chronoshelf.sources.folder_table import CommitLog
from chronoshelf.sources.history_tables import (
    HistoryTable,
    LateChangeError,
    OutOfOrderHistory,
)
from tests.support import one_by_one
from tests.support.frames import (
    OPEN_END_DT,
    SECOND,
    format_timestamp,
    assert_same_rows,
    create_df,
    collect_rows,
    read_table_rows,
)

JANUARY, MARCH, MAY, JULY = (datetime(2024, month, 15) for month in (1, 3, 5, 7))
INITIAL_CHANGES = [
    (1, "tea", 10, JANUARY),
    (2, "tea", 11, MARCH),
    (3, "tea", 12, MAY),
    (4, "jam", 5, MAY),
]
EXISTING_VERSIONS = one_by_one.apply_changes([], INITIAL_CHANGES)
ON_TIME = (5, "tea", 13, JULY)
LATE = (6, "jam", 4, MARCH)


@pytest.fixture
def table(spark, workspace):
    table = prices.get_or_create_price_table(spark, workspace.table("prices"))
    table.append(create_df(spark, PRICE_HISTORY_SCHEMA, EXISTING_VERSIONS))
    return table


def test_existing_or_missing_table_raises_except_with_get_or_create(
    spark, workspace, table
):
    with pytest.raises(FileExistsError):
        table.create()
    assert_same_rows(
        prices.get_or_create_price_table(spark, workspace.table("prices")).versions(),
        EXISTING_VERSIONS,
    )
    with pytest.raises(FileNotFoundError):
        HistoryTable(
            spark, workspace.table("other"), PRICE_HISTORY_SCHEMA, PRICE_DIMENSION
        ).current()


def test_history_table_is_queryable_by_name_in_sql(spark, workspace):
    table_name = workspace.table("prices")
    table = prices.get_or_create_price_table(spark, table_name)
    assert (
        spark.table(table_name).dtypes
        == create_df(spark, PRICE_HISTORY_SCHEMA, []).dtypes
    )
    for count in (1, 4):
        table.apply(
            create_df(
                spark,
                CHANGE_SCHEMA,
                INITIAL_CHANGES[spark.table(table_name).count() : count],
            )
        )
        expected = one_by_one.apply_changes([], INITIAL_CHANGES[:count])
        assert_same_rows(spark.sql(f"SELECT * FROM {table_name}"), expected)


def test_get_or_create_rejects_existing_non_history_table(spark, workspace):
    tables.create(spark, workspace.table("prices"), PRICE_HISTORY_SCHEMA)
    with pytest.raises(FileExistsError, match="not a history"):
        prices.get_or_create_price_table(spark, workspace.table("prices"))


def test_merge_does_not_rewrite_closed_versions(spark, table):
    closed_files = {
        path for path in table.versions().inputFiles() if "shelf=closed" in path
    }
    table.merge(create_df(spark, CHANGE_SCHEMA, [ON_TIME]))
    assert closed_files and closed_files < set(table.versions().inputFiles())
    assert not closed_files & set(table.current().inputFiles())
    assert_same_rows(table.current(), [("tea", 13), ("jam", 5)])
    assert [folder.rpartition("/")[2] for folder in table.unlisted()] == ["shelf=open"]


def test_merge_raises_on_late_change_unless_quarantine_is_set(spark, workspace, table):
    batch_df = create_df(spark, CHANGE_SCHEMA, [ON_TIME, LATE, LATE])
    with pytest.raises(LateChangeError):
        table.merge(batch_df)
    assert_same_rows(table.versions(), EXISTING_VERSIONS)

    table.merge(batch_df, quarantine=workspace.folder("late"))
    assert_same_rows(
        table.versions(), one_by_one.apply_changes(EXISTING_VERSIONS, [ON_TIME])
    )
    assert_same_rows(spark.read.parquet(workspace.folder("late")).drop("batch"), [LATE])


def test_retried_merge_does_not_duplicate_quarantined_rows(
    spark, workspace, table, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    merge_args = (
        create_df(spark, CHANGE_SCHEMA, [ON_TIME, LATE]),
        workspace.folder("late"),
        "2024/07",
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HistoryTable, "apply", raise_interrupted)
        table.merge(*merge_args)
    table.merge(*merge_args)
    assert_same_rows(spark.read.parquet(workspace.folder("late")), [(*LATE, "2024/07")])


def test_merge_is_idempotent_for_named_batch(spark, table):
    changes = [ON_TIME, (7, "tea", 14, JULY + 9 * SECOND)]
    for _ in range(2):
        table.merge(create_df(spark, CHANGE_SCHEMA, changes), batch="july")
    assert_same_rows(
        table.versions(), one_by_one.apply_changes(EXISTING_VERSIONS, changes)
    )


def test_commit_log_finds_batches_in_commits_without_batch_list(spark, tmp_path):
    (tmp_path / "_commits").mkdir()
    for commit_no, batch in enumerate(['"may"', "null"], start=1):
        (tmp_path / f"_commits/{commit_no:08d}.json").write_text(
            f'{{"batch": {batch}, "parts": []}}'
        )
    commit_log = CommitLog(spark, str(tmp_path))
    assert commit_log.holds("may") and not commit_log.holds("june")


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = table.versions().withColumn("price", expr("1 DIV (price - 11)"))
    with pytest.raises(PySparkException):
        table.rewrite(failing_df)
    assert_same_rows(table.versions(), EXISTING_VERSIONS)


def test_set_now_uses_single_timestamp(spark, table):
    new_prices_df = create_df(spark, "name STRING, price INT", [("tea", 20)])
    now = datetime.fromisoformat(table.set_now(new_prices_df))
    assert_same_rows(
        table.versions(),
        one_by_one.apply_changes(EXISTING_VERSIONS, [(9, "tea", 20, now)]),
    )


def test_merge_snapshot_closes_versions_of_missing_keys(spark, table):
    table.merge_snapshot(
        create_df(spark, "name STRING, price INT", [("tea", 12)]), str(JULY)
    )
    assert_same_rows(
        table.versions(), [*EXISTING_VERSIONS[:3], ("jam", 5, MAY + SECOND, JULY)]
    )


def test_archive_is_idempotent_and_keeps_all_versions_readable(table):
    table.archive("2024-04-01")
    files = set(table.versions().inputFiles())
    table.archive("2024-04-01")
    assert set(table.versions().inputFiles()) == files

    table.archive("2024-06-01")
    assert_same_rows(
        table.versions_by_tier().select("price", "tier", "archive_month"),
        [(10, "archive", date(2024, 3, 1)), (11, "archive", date(2024, 5, 1))]
        + [(12, "live", None), (5, "live", None)],
    )
    assert_same_rows(table.as_of(str(MARCH)), [("tea", 10)])


def test_month_end_refresh_overwrites_only_requested_month(spark, workspace):
    snapshots = prices.MonthEndSnapshots(spark, workspace.folder("lists"))
    snapshots.refresh(
        create_df(spark, PRICE_HISTORY_SCHEMA, EXISTING_VERSIONS),
        date(2024, 1, 1),
        date(2024, 3, 1),
    )
    corrected_df = create_df(
        spark, PRICE_HISTORY_SCHEMA, [("tea", 99, JANUARY, OPEN_END_DT)]
    )
    snapshots.refresh(corrected_df, date(2024, 2, 1), date(2024, 2, 1))
    assert_same_rows(
        snapshots.scan().drop("name"),
        [(date(2024, 1, 31), 10), (date(2024, 2, 29), 99), (date(2024, 3, 31), 11)],
    )


@pytest.mark.parametrize("stop", [1, 3])
def test_interrupted_load_exposes_only_committed_batches_and_resumes(
    spark, workspace, stop
):
    batches = [
        [INITIAL_CHANGES[0], ON_TIME],
        [INITIAL_CHANGES[2], INITIAL_CHANGES[3]],
        [INITIAL_CHANGES[1], LATE],
    ]
    schema = f"{CHANGE_SCHEMA}, week INT"
    weekly_changes = [
        (*change, week) for week, batch in enumerate(batches) for change in batch
    ]
    changes_df = create_df(spark, schema, weekly_changes)

    def open_history():
        return OutOfOrderHistory(
            spark, workspace.folder("history"), schema, PRICE_DIMENSION
        )

    def assert_batches_committed(count):
        applied_changes = [change for batch in batches[:count] for change in batch]
        versions_df = open_history().versions().select(PRICE_DIMENSION.columns)
        assert_same_rows(versions_df, one_by_one.apply_changes([], applied_changes))
        assert open_history().commits.latest().number == count

    with pytest.raises(restart.Stopped):
        open_history().load(changes_df, "week", restart.fail_before_commit(stop))
    assert_batches_committed(stop - 1)
    for _ in range(2):
        open_history().load(changes_df, "week")
        assert_batches_committed(3)


def test_clock_stamped_price_update(spark, odd_dir, either_plan):
    started_at = datetime.fromisoformat(get_current_timestamp(spark))
    result_df = clock_stamped_price_update(spark, odd_dir)
    ((start,),) = collect_rows(
        result_df.where("effect = 'opened'").select("start_dt").distinct()
    )
    now = datetime.fromisoformat(start) - SECOND
    assert started_at <= now <= datetime.fromisoformat(get_current_timestamp(spark))

    prices_by_title = {}
    for _, _, title, price in read_table_rows(odd_dir, "products"):
        if title is not None:
            prices_by_title.setdefault(title, []).extend(
                [] if price is None else [price]
            )
    expected = [
        (
            title,
            max(list_prices, default=None),
            start,
            format_timestamp(OPEN_END_DT),
            "opened",
        )
        for title, list_prices in prices_by_title.items()
    ]
    for name, price, start_dt, end_dt in read_table_rows(odd_dir, "price_history"):
        end, effect = (
            (now, "closed")
            if name in prices_by_title and end_dt == OPEN_END_DT
            else (end_dt, "kept")
        )
        expected.append(
            (name, price, format_timestamp(start_dt), format_timestamp(end), effect)
        )
    assert_same_rows(result_df, expected)
