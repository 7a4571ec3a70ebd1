"""Shared fixtures for the Spark session and test directories."""

import os
from functools import partial

import pytest

from shredline import Warehouse, build_session
from shredline.operators.chains import MAX_CHAIN_ROWS_KEY
from shredline.operators.windows import MAX_WINDOW_ROWS_KEY
from shredline.sinks.folders import ScratchDir
from tests.odd_tables import write_with_edge_cases
from tests.sequential.loader import LandedTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC to catch results that depend on the time zone."""
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
            "spark.driver.memory": "6g",
        },
    )


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def landed(tmp_path_factory, data_dir):
    """Return the sf0.01 tables extended with edge-case runs."""
    landing_dir = tmp_path_factory.mktemp("landed")
    write_with_edge_cases(os.path.join(data_dir, "sf0.01"), landing_dir)
    return LandedTables(str(landing_dir))


@pytest.fixture
def scratch(spark):
    with ScratchDir(spark) as scratch_dir:
        yield scratch_dir


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark, request):
    """Return a function that overrides Spark session settings for the current test."""

    def override_settings(settings):
        for name, value in settings.items():
            previous = spark.conf.get(name, None)
            spark.conf.set(name, value)
            request.addfinalizer(
                partial(spark.conf.set, name, previous)
                if previous
                else partial(spark.conf.unset, name)
            )

    return override_settings


@pytest.fixture
def interpreted(configure):
    """Disable codegen for tests that run many small jobs, where compilation would dominate the runtime."""
    configure(
        {
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        }
    )


@pytest.fixture
def tiny_group_limits(configure):
    """Treat groups of more than a few rows as too large for one task."""
    configure({MAX_CHAIN_ROWS_KEY: "3", MAX_WINDOW_ROWS_KEY: "3"})


@pytest.fixture(params=["small groups", "large groups"])
def any_group_size(request):
    if request.param == "large groups":
        request.getfixturevalue("tiny_group_limits")
