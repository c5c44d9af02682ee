import os
import time

import pytest

from sheetmill.commands import QUERIES
from sheetmill.session import build_session
from sheetmill.sources.flat_output import OutputFolder
from sheetmill.sources.warehouse import Warehouse
from tests.building import append_parquet_file
from tests.comparing import bag
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python converts timestamps in the local time zone; pin it so naive test datetimes mean UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # A large UTC offset with DST catches code that depends on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs, too short to benefit from the optimizing JIT.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    for name, rows in EDGE_CASE_ROWS.items():
        append_parquet_file(edge_case_dir / f"{name}.parquet", rows, name)
    return str(edge_case_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query on given rows and sorts the result, nulls first."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            append_parquet_file(tmp_path / f"{name}.parquet", rows, name)
        rows = bag(QUERIES[query](spark, str(tmp_path))).elements()
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_query
