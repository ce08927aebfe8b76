import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from farehouse.session import build_session
from farehouse.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    }
    session = build_session("farehouse-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that simulates large inputs: many splits and partitions, and no automatic broadcast joins.

    Its time zone has daylight saving and a half-hour offset.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    session.conf.set("spark.sql.files.openCostInBytes", "1k")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def dataset_dirs(data_root, awkward_dir, tmp_path_factory):
    prebuilt_dirs = {name: str(data_root / name) for name in ("sf0.001", "sf0.01")}
    return prebuilt_dirs | {
        "awkward": awkward_dir,
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def data_dir(dataset, dataset_dirs):
    """Return the directory for the test's ``dataset`` parameter."""
    return dataset_dirs[dataset]


@pytest.fixture(scope="module")
def pending_results(request, spark, strained_spark, dataset_dirs):
    """Submit the queries for a module's selected tests. They run concurrently because small jobs are mostly idle."""

    def run_query(query, dataset):
        return query(
            strained_spark if dataset == "awkward" else spark, dataset_dirs[dataset]
        ).toArrow()

    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    cases = [
        (test.callspec.params["query"], test.callspec.params["dataset"])
        for test in tests
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(query, dataset, pending_results):
    """Return the result of running the test's ``query`` on its ``dataset``, as an Arrow table.

    The column names and types must match those in ``result_types.txt``.
    """
    table = pending_results[query, dataset].result()
    expected_schemas = dict(
        line.split(": ")
        for line in (Path(__file__).parent / "result_types.txt")
        .read_text()
        .splitlines()
    )
    actual_schema = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    assert (
        ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in actual_schema
        )
        == expected_schemas[query.__name__]
    )
    return table


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    return inbox_dir
