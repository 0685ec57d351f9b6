import os
from concurrent.futures import ThreadPoolExecutor
from inspect import signature
from pathlib import Path

import pytest

from flowlens.session import FOREST_BYTES, LOOKUP_BYTES, ROWS_PER_TASK, build_session
from flowlens.sources.storage import Location
from flowlens.sources.workspace import Workspace
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Flow timestamps are timezone-naive, so daylight saving time must not affect results.
            "spark.sql.session.timeZone": "Europe/Berlin",
            # Tests run many short jobs, for which the optimising JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
            ),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session that forces large-table code paths: no broadcasts or single-task processing."""
    session = spark.newSession()
    session.conf.set(LOOKUP_BYTES, 0)
    session.conf.set(FOREST_BYTES, 12_000)
    session.conf.set(ROWS_PER_TASK, 70)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    return session


@pytest.fixture(scope="session")
def snug_spark(spark):
    """Return a session where small lookup tables exceed the broadcast limit but their key filters fit."""
    session = spark.newSession()
    session.conf.set(LOOKUP_BYTES, 4096)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.make_all_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory with saved models but no flows, lines or logs."""
    models, nodes = odd_tables.make_saved_forests()
    folder = tmp_path_factory.mktemp("empty")
    return odd_tables.write_tables(folder, saved_models=models, forest_nodes=nodes)


@pytest.fixture(scope="session")
def sessions(spark, snug_spark, cramped_spark) -> dict:
    return {"roomy": spark, "snug": snug_spark, "cramped": cramped_spark}


@pytest.fixture(scope="session")
def data_dirs(small_dir, medium_dir, odd_dir, empty_dir) -> dict:
    return {
        "small": small_dir,
        "medium": medium_dir,
        "odd": odd_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run a module's tests concurrently in a thread pool, since small Spark jobs mostly wait.

    Each test still reports its own outcome. The tests must not use function-scoped fixtures.
    """
    pool = ThreadPoolExecutor(6)
    for test in request.session.items:
        if test.module is request.module:
            params = test.callspec.params if hasattr(test, "callspec") else {}
            fixture_names = signature(test.obj).parameters.keys() - params.keys()
            fixtures = {name: request.getfixturevalue(name) for name in fixture_names}
            future = pool.submit(test.obj, **params, **fixtures)
            test.obj = lambda future=future, **_: future.result()
    yield
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path))
