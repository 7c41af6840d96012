"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import hostile
from tests.helpers import assert_scalable, get_executed_plan, run_query, settings
from tillworks.operators.skew import SLICE_ROWS_SETTING
from tillworks.session import build_session

# Exercise the large-table code paths with a few hundred rows: disable auto broadcast joins and split hot keys.
SMALL_SLICE_CONF = {
    SLICE_ROWS_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
MAX_CONCURRENT_QUERIES = 5


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="sf0.01,hostile",
        help="folders of TEST_DATA_DIR, 'hostile' or 'empty'",
    )
    parser.addoption("--seed", type=int, default=0, help="makes other hostile tables")


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("data").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with DST to check that results do not depend on the session time zone."""
    local_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "Europe/Madrid",
    }
    session = build_session("local[*]", local_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def hostile_tables(request):
    return hostile.tables(request.config.getoption("seed"))


@pytest.fixture(scope="session")
def hostile_dir(spark, hostile_tables, tmp_path_factory):
    return hostile.write_tables(hostile_tables, tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_dir(spark, hostile_tables, tmp_path_factory):
    tables = {
        name: rows if name == "param_files" else []
        for name, rows in hostile_tables.items()
    }
    return hostile.write_tables(tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def shop_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="module")
def data_dir(request, spark):
    """Yield each selected dataset's directory. Generated datasets use small slices so that hot keys are split."""
    if request.param in ("hostile", "empty"):
        with settings(spark, SMALL_SLICE_CONF):
            yield request.getfixturevalue(f"{request.param}_dir")
    else:
        yield get_test_data_dir(request.param)


@pytest.fixture(scope="module")
def scalable_writes(spark):
    """Assert that every write has a scalable plan, since the plan of a materialized result shows only a scan."""
    df_class = type(spark.range(0))
    original_write_getter = df_class.write.fget

    def get_checked_writer(df):
        assert_scalable(get_executed_plan(df))
        return original_write_getter(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(get_checked_writer))
        yield


@pytest.fixture(scope="module")
def started_queries(request, spark, data_dir, scalable_writes):
    """Run the queries for a module's selected tests concurrently, since small jobs leave most cores idle."""
    tests = [
        item
        for item in request.session.items
        if item.path == request.path and "result" in item.fixturenames
    ]
    queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        yield {
            query: pool.submit(run_query, spark, data_dir, query) for query in queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_queries, query):
    """Return the result of the parametrized ``query`` on the current dataset."""
    return started_queries[query].result()


@pytest.fixture
def tiny_slices(spark):
    with settings(spark, SMALL_SLICE_CONF):
        yield
