"""Shared fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest

from orderlake.session import build_session
from tests import awkward
from tests.build import make_store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    # Tests run many short queries, for which the JVM's optimizing compiler only adds overhead.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{jvm_options} -Dderby.system.home={tmp_dir}",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC session time zone to verify that dates and hours are always computed in UTC.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def tables(request, data_dir, tmp_path_factory) -> str:
    """Return a source path, parametrized over the sample, edge-case and empty datasets."""
    if request.param == "sample":
        return str(data_dir / "sf0.01")
    rows_by_table = awkward.TABLES if request.param == "awkward" else {}
    return make_store(tmp_path_factory.mktemp(request.param), **rows_by_table)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings until the end of the test."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_room_to_broadcast(configure) -> None:
    """Make any table broadcast fail without affecting Spark's join strategy selection."""
    configure({"spark.sql.maxBroadcastTableSize": "1"})
