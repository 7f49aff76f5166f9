import os
from pathlib import Path

import pytest

from deedbook.session import build_session
from deedbook.sources.buckets import Buckets
from deedbook.warehouse import Warehouse
from tests.rough_tables import generate_dirty_tables, write_tables

pytest.register_assert_rewrite("tests.support")


def require_test_data_dir(name):
    """Return a subdirectory of ``TEST_DATA_DIR``, or skip the test if that variable is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with DST to expose any step that converts a naive timestamp through the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", params=["sf0.01", "odd", "rough", "empty"])
def data_dir(request, tmp_path_factory):
    """Return a directory of input tables: standard, standard with extra nulls and duplicates, dirty, or empty."""
    if request.param in ("rough", "empty"):
        return write_tables(
            tmp_path_factory.mktemp(request.param),
            generate_dirty_tables() if request.param == "rough" else {},
        )
    dataset_dir = require_test_data_dir(request.param)
    if request.param == "odd" and not dataset_dir.exists():
        pytest.skip(f"{dataset_dir} does not exist")
    return str(dataset_dir)


@pytest.fixture(scope="session")
def rough_data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("rough"), generate_dirty_tables(seed=2))


@pytest.fixture(scope="session")
def small_data_dir():
    return str(require_test_data_dir("sf0.001"))


@pytest.fixture(scope="session")
def large_data_dir():
    return str(require_test_data_dir("sf0.1"))


@pytest.fixture
def eight_buckets(monkeypatch):
    """Distribute the keys of every bucketed table round-robin across eight buckets, regardless of table size."""
    monkeypatch.setattr(Buckets, "for_size", lambda *_: Buckets(count=8))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
