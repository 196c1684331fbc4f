"""Test each job against its reference SQL and check invariants shared by all jobs."""

import pyarrow.parquet as pq

from chronoshelf import plans
from chronoshelf.__main__ import main
from chronoshelf.session import overriding
from tests.support.frames import assert_same_rows
from tests.support.job_runs import parametrize_job_runs


@parametrize_job_runs(*plans.jobs(), on=("odd",))
def test_write_and_result_plans_have_no_cross_join(run):
    assert (
        "CartesianProduct" not in run.plan and "BroadcastNestedLoopJoin" not in run.plan
    )


@parametrize_job_runs("price_history_merge", "stream_price_history", on=("odd",))
def test_captured_plans_include_write_plans(run):
    assert "Window" in run.plan


@parametrize_job_runs("prices_as_of", "current_prices", "conform_types")
def test_row_wise_jobs_use_no_shuffle_or_python_udf(run):
    assert "Exchange" not in run.plan and "Python" not in run.plan


@parametrize_job_runs("current_prices", on=("sample",))
def test_cli_writes_job_result(spark, run, tmp_path):
    with overriding(spark, "spark.sql.session.timeZone", "UTC"):
        main([run.job, run.data_dir, "--output", str(tmp_path / "result")])
    assert_same_rows(
        map(dict.values, pq.read_table(tmp_path / "result").to_pylist()), run.rows
    )
