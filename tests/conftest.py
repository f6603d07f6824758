import os
from pathlib import Path

import pytest

from matinee.session import build_session, override_settings
from matinee.sources.tables import Warehouse
from tests import odd_tables
from tests.helpers import TINY_LIMITS


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to verify that results do not depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = build_session("matinee-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sample tables at each scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of the sample tables.", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> Path:
    return odd_tables.write_tables(tmp_path_factory.mktemp("odd"), odd_tables.ROWS)


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> Path:
    empty_tables = dict.fromkeys(odd_tables.ROWS, ())
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tiny_limits(spark):
    """Lower the size limits so small tables exercise the salted, sharded and tiled code paths."""
    with override_settings(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["default_limits", "tiny_limits"])
def any_limits(request):
    """Run a test with both the small-table and the large-table query plans."""
    if request.param == "tiny_limits":
        request.getfixturevalue("tiny_limits")
