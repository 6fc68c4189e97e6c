"""Shared fixtures: a single local SparkSession and the test data directories."""

import os
from pathlib import Path

import pytest

from modelmill.operators.skew import MIN_GROUP_ROWS_SETTING
from modelmill.plans.workspace import Workspace
from modelmill.session import build_session
from modelmill.sources.tables import SCHEMAS
from tests import awkward_tables
from tests.support import write_table_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the time zone, so run the tests in one with a UTC offset and DST.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("modelmill tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(sample_root):
    """Return the path to a dataset large enough for meaningful held-out accuracy."""
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward_tables.build_tables().items():
        write_table_file(tables_dir / f"{name}.parquet", name, rows)
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table_file(tables_dir / f"{name}.parquet", name, [])
    return str(tables_dir)


@pytest.fixture
def every_group_is_hot(spark):
    """Lower the skew threshold so that small inputs exercise the salting and slicing code paths."""
    spark.conf.set(MIN_GROUP_ROWS_SETTING, "2")
    yield
    spark.conf.unset(MIN_GROUP_ROWS_SETTING)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Provide the sample tables with default settings, then the edge-case tables with skew handling forced on."""
    if request.param == "awkward":
        request.getfixturevalue("every_group_is_hot")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))
