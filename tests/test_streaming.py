"""Streaming job output must not depend on arrival order, batch boundaries or restarts."""

from datetime import datetime, timedelta
from functools import partial
from random import Random

import pytest

from chronoshelf.analytics import catalog
from chronoshelf.prices import CHANGE_SCHEMA
from chronoshelf.schemas import INPUT_SCHEMAS
from chronoshelf.session import overriding
from chronoshelf.sources import csv_files, files
from chronoshelf.sources.folder_table import CommitLog
from chronoshelf.sources.inputs import load
from chronoshelf.streaming import ingest, monitoring, prices
from chronoshelf.streaming.replay import FileFeed, replay
from tests.support.frames import (
    assert_same_rows,
    create_df,
    collect_rows,
    read_table_rows,
)
from tests.support.job_runs import query_expected_rows


def make_out_of_order_batches(rows, num_batches=3):
    """Split rows into randomly ordered batches, with some rows duplicated across batches."""
    spark, schema, rows = rows.sparkSession, rows.schema.toDDL(), collect_rows(rows)
    Random(7).shuffle(rows)
    return [
        create_df(spark, schema, rows[index::num_batches] + rows[:9])
        for index in range(num_batches)
    ]


def run(create_job, batches):
    """Process each batch twice, simulating Spark's replay after a failure before the checkpoint commit."""
    for batch_id, batch_df in enumerate(batches):
        for _ in range(2):
            create_job().process(batch_df, batch_id)
    return create_job().result()


@pytest.mark.parametrize(
    "job, name",
    [
        (ingest.ChangeLandingJob, "stream_change_landing"),
        (prices.CurrentPricesJob, "stream_current_prices"),
        (monitoring.HourlyCountsJob, "stream_hourly_change_counts"),
        (monitoring.RepricingSessionsJob, "stream_repricing_sessions"),
    ],
)
def test_price_change_jobs_match_reference_sql(spark, workspace, odd_dir, job, name):
    batches = make_out_of_order_batches(load(spark, odd_dir, "price_changes"))
    result_df = run(partial(job, spark, workspace.folder("state")), batches)
    assert_same_rows(result_df, query_expected_rows(odd_dir, name))


def test_small_batch_recomputes_only_affected_hours(spark, workspace, small_dir):
    changes = sorted(read_table_rows(small_dir, "price_changes"))
    job = monitoring.HourlyCountsJob(spark, workspace.folder("state"))
    job.process(create_df(spark, INPUT_SCHEMAS["price_changes"], changes[3:]), 0)
    with overriding(spark, "spark.sql.autoBroadcastJoinThreshold", 1000):
        job.process(create_df(spark, INPUT_SCHEMAS["price_changes"], changes[:5]), 1)

    assert_same_rows(
        job.result(), query_expected_rows(small_dir, "stream_hourly_change_counts")
    )
    rewritten_df = spark.read.parquet(*job.result().inputFiles()).where("commit_no = 2")
    assert rewritten_df.count() == len({f"{change[3]:%F %H}" for change in changes[:5]})


def test_price_jump_alerts_match_reference_sql(spark, workspace, odd_dir):
    list_prices_df = catalog.get_list_prices(load(spark, odd_dir, "products"))
    create_job = partial(
        monitoring.PriceJumpAlertsJob, spark, workspace.folder("state"), list_prices_df
    )
    result_df = run(
        create_job, make_out_of_order_batches(load(spark, odd_dir, "price_changes"))
    )
    assert_same_rows(
        result_df, query_expected_rows(odd_dir, "stream_price_jump_alerts")
    )


def test_lookup_pricing_matches_reference_sql(spark, workspace, odd_dir):
    combined_df = prices.PriceLookupJob.combine(
        load(spark, odd_dir, "price_lookups"), load(spark, odd_dir, "price_changes")
    )
    result_df = run(
        partial(prices.PriceLookupJob, spark, workspace.folder("state")),
        make_out_of_order_batches(combined_df),
    )
    assert_same_rows(result_df, query_expected_rows(odd_dir, "stream_lookup_pricing"))


def test_failure_between_commits_of_one_batch_causes_no_data_loss(
    spark, workspace, monkeypatch
):
    def make_change(seq, minutes):
        return seq, "tea", seq, datetime(2025, 1, 1) + timedelta(minutes=minutes)

    create_job = partial(
        monitoring.RepricingSessionsJob, spark, workspace.folder("state")
    )
    create_job().process(
        create_df(
            spark,
            CHANGE_SCHEMA,
            [make_change(1, 0), make_change(2, 60), make_change(3, 61)],
        ),
        0,
    )
    late_df = create_df(spark, CHANGE_SCHEMA, [make_change(4, 30)])
    original_add = CommitLog.add

    def commit_then_fail(*args):
        original_add(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "add", commit_then_fail)
        create_job().process(late_df, 1)
    assert_same_rows(create_job().result().select("changes"), [(2,)])

    create_job().process(late_df, 1)
    assert_same_rows(
        create_job().result(),
        [("tea", make_change(1, 0)[3], make_change(3, 61)[3], 4, 1, 4)],
    )


def test_late_file_does_not_overwrite_newer_rows_and_rejects_are_quarantined_once(
    spark, workspace, tmp_path
):
    records_by_file = {
        "1@200": "1,,new,\n1,oops\n",
        "3@300": "",
        "2@100": "1,1,old,1\n2,2,only,2",
    }
    for name, records in records_by_file.items():
        (tmp_path / f"{name}.csv").write_text(
            records and "id,category_id,title,price\n" + records
        )
        job = ingest.CatalogUpsertJob(spark, workspace.folder("state"), str(tmp_path))
        job.start(
            files.stream_file_paths(spark, str(tmp_path), csv_files.PATTERN)
        ).awaitTermination()
    assert_same_rows(job.result(), [(1, None, "new", None, 1), (2, 2, "only", 2, 2)])
    (tmp_path / "3@300.csv").unlink()
    assert_same_rows(job.quarantined().select("raw"), [("1,oops",), (None,)])


def replay_files(job_cls, deliveries_df, unpack, pattern, base_dir):
    """Replay files through a job and return its result, batch count and checkpointed file source log."""
    feed = FileFeed(
        deliveries_df, "delivered_at", str(base_dir / "inbox"), unpack, pattern
    )
    result_df = replay(
        partial(
            job_cls, deliveries_df.sparkSession, str(base_dir / "state"), feed.inbox
        ),
        feed,
    )
    batch_logs = list((base_dir / "state/offsets/sources/0").glob("[0-9]*"))
    return result_df, len(batch_logs), "".join(path.read_text() for path in batch_logs)


def test_landing_completes_partial_batch_and_partitions_by_day(
    spark, odd_dir, tmp_path
):
    changes = sorted(set(read_table_rows(odd_dir, "price_changes")))[:20]
    job = ingest.ChangeLandingJob(spark, str(tmp_path))
    for batch_rows in (changes[:10], changes):
        job.process(create_df(spark, INPUT_SCHEMAS["price_changes"], batch_rows), 0)
    assert_same_rows(job.result().drop("change_day"), changes)
    partition_dirs = {
        path.name for path in (tmp_path / "days").iterdir() if path.is_dir()
    }
    assert partition_dirs == {f"change_day={change[3].date()}" for change in changes}
