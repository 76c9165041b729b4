"""Shared fixtures: a local Spark session and sample, edge-case and empty input directories."""

import os

import pytest

from finpanel.operators.skew import MIN_HOT_ROWS_SETTING
from finpanel.session import build_session
from tests import made_up_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up_tables.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up_tables.awkward()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up_tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def small_keys_are_hot(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    with settings(spark, {MIN_HOT_ROWS_SETTING: "4"}):
        yield
