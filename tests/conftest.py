"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import write_export
from wakehouse.session import build_session
from wakehouse.sources.landing import LandingArea

# The suite runs thousands of tiny jobs, which finish faster with the optimizing JIT compiler disabled.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tests",
        "local[4, 2]",
        {
            "spark.sql.shuffle.partitions": "3",
            # Results must not depend on the session's time zone, so the tests run in an unusual one.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the exports sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleet_export(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(generate_edge_case_tables(), [])
    )


@pytest.fixture(scope="module", params=["fleet", "awkward", "empty"])
def export(request) -> str:
    """Parametrize a test over the fleet, edge-case and empty exports."""
    return request.getfixturevalue(f"{request.param}_export")


@pytest.fixture
def landing(spark, tmp_path) -> LandingArea:
    return LandingArea(spark, str(tmp_path / "landing"))
