"""Shared fixtures for the local Spark session, sample data and failure injection."""

import os
from contextlib import contextmanager

import pytest

from gaugehouse.session import build_session
from gaugehouse.sources.table import Table
from tests.odd_tables import generate_edge_case_tables
from tests.support import SimulatedJobFailure, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "2g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            # Use a zone far from UTC with daylight saving time to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/Denver",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stopping_before():
    """Return a context manager that injects a job failure and asserts that it is raised.

    The failure occurs after the named table's files are written but before they are committed.
    """

    @contextmanager
    def fail_before_commit(table_name: str):
        original_commit = Table._commit

        def patched_commit(table, *args):
            if table.path.endswith(f"/{table_name}"):
                raise SimulatedJobFailure(f"stopped before {table_name}")
            original_commit(table, *args)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Table, "_commit", patched_commit)
            with pytest.raises(Exception, match=f"stopped before {table_name}"):
                yield

    return fail_before_commit
