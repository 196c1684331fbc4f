import os
from contextlib import ExitStack

import pytest

from chronoshelf.session import build_session, overriding
from chronoshelf.workspace import Workspace
from tests.support import job_runs, odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        # Allow one retry per task, since a cluster also retries failed tasks.
        "spark.master": "local[4,2]",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # A time zone with DST exposes timestamp conversions that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "2g",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session(cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    yield session
    session.stop()


@pytest.fixture
def workspace(spark):
    return Workspace(spark)


@pytest.fixture
def split_hot_keys(spark):
    with ExitStack() as stack:
        for setting in job_runs.SKEW_SPLIT_CONF.items():
            stack.enter_context(overriding(spark, *setting))
        yield


@pytest.fixture(params=["whole keys", "split keys"])
def either_plan(request):
    if request.param == "split keys":
        request.getfixturevalue("split_hot_keys")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(
        odd_tables.generate_tables(), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def finished_runs(request, spark, small_dir, medium_dir, odd_dir, tmp_path_factory):
    empty_dir = odd_tables.write({}, tmp_path_factory.mktemp("empty"))
    data_dirs = {
        "sample": small_dir,
        "medium": medium_dir,
        "odd": odd_dir,
        "empty": empty_dir,
    }
    tests = (item for item in request.session.items if "run" in item.fixturenames)
    return job_runs.run_all(
        spark, {item.callspec.params["run"] for item in tests}, data_dirs
    )


@pytest.fixture
def run(request, finished_runs):
    return finished_runs[request.param].result()
