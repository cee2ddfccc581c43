"""Shared fixtures for the Spark session and the test data directories."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from tabweave.plans.catalog import SCHEMAS
from tabweave.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_TABLE_CONF, settings

# The tests run many short jobs, so favour fast startup over peak throughput.
SPARK_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.buffer.pageSize": "2m",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    # Use four cores and allow one retry per task so that tests can inject task failures.
    session = build_session("local[4,2]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    # Use a zone with daylight saving time to check that results do not depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def scattered_dir(small_dir, tmp_path_factory):
    """Copy the ``small_dir`` tables with their rows shuffled and split across several files."""
    output_dir = tmp_path_factory.mktemp("scattered")
    for name in SCHEMAS:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        (output_dir / f"{name}.parquet").mkdir()
        for part, row_indices in enumerate(
            np.array_split(np.random.default_rng(0).permutation(len(table)), 5)
        ):
            pq.write_table(
                table.take(row_indices),
                output_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(output_dir)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_plans(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(params=["small plans", "large plans"])
def either_plan(request):
    if request.param == "large plans":
        request.getfixturevalue("large_plans")
