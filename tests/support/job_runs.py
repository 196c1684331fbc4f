"""Helpers for running jobs end to end in tests.

Jobs on small tables spend most of their time waiting, so those needed by the selected tests run
concurrently, each in its own Spark session. A test declares its jobs with `@parametrize_job_runs`
and receives each result through the `run` fixture.
"""

from collections import defaultdict
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass
from threading import Lock
from unittest.mock import patch

import duckdb
import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import DataFrameWriter

from chronoshelf import plans
from chronoshelf.operators import skew
from tests.support import odd_tables
from tests.support.frames import get_physical_plan, collect_rows, read_table_rows

# Force the query plans of a large input on small test data: broadcast joins are disabled and
# hot keys are split.
SKEW_SPLIT_CONF = {
    skew.MIN_HOT_ROWS: "4",
    skew.MIN_INPUT_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Identifies the job that owns a session. Streaming queries inherit it in their cloned sessions.
_JOB_OWNER_KEY = "tests.job"


def parametrize_job_runs(*jobs: str, on: tuple[str, ...] = ("sample", "odd")):
    """Parametrize the `run` fixture with every combination of job and dataset.

    The "sample" dataset uses the default plans; the "odd" dataset forces hot-key splitting.
    """
    cases = [(job, dataset) for job in jobs for dataset in on]
    return pytest.mark.parametrize("run", cases, indirect=True, ids="-".join)


@dataclass(frozen=True)
class JobRun:
    job: str
    data_dir: str
    columns: list[str]
    rows: list[tuple]
    # Physical plans of every DataFrame the job wrote, followed by the plan of its result.
    plan: str

    def input(self, table: str) -> list[tuple]:
        return read_table_rows(self.data_dir, table)


def run_all(spark, cases, data_dirs: dict[str, str]) -> dict[tuple[str, str], Future]:
    jobs = plans.jobs()
    write_plans = defaultdict(list)
    # Derby can deadlock when tables are created and dropped concurrently.
    derby_lock = Lock()

    def run_job(job, dataset):
        session = spark.newSession()
        session.conf.set(_JOB_OWNER_KEY, f"{job} {dataset}")
        for setting in SKEW_SPLIT_CONF.items() if dataset == "odd" else ():
            session.conf.set(*setting)
        with derby_lock if "database" in job else nullcontext():
            result_df = jobs[job](session, data_dirs[dataset])
            rows = collect_rows(result_df)
            plan = "".join(
                [*write_plans[f"{job} {dataset}"], get_physical_plan(result_df)]
            )
            return JobRun(job, data_dirs[dataset], result_df.columns, rows, plan)

    def create_recording_writer(df):
        if owner := df.sparkSession.conf.get(_JOB_OWNER_KEY, None):
            write_plans[owner].append(get_physical_plan(df))
        return DataFrameWriter(df)

    # The first streaming query would start the callback server, but that is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    write_patch = patch.object(
        type(spark.range(0)), "write", property(create_recording_writer)
    )
    with write_patch, ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_job, *case) for case in cases}


def query_expected_result(data_dir: str, job: str) -> tuple[list[str], list[tuple]]:
    """Run the job's reference SQL in DuckDB and return the column names and rows."""
    connection = duckdb.connect()
    for table in odd_tables.SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    result = connection.execute(plans.expected_sql()[job])
    return [column[0] for column in result.description], result.fetchall()


def query_expected_rows(data_dir: str, job: str) -> list[tuple]:
    return query_expected_result(data_dir, job)[1]
