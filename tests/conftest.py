"""Fixtures shared by all tests."""

import os

import pytest

from floodmark.operators import joins
from floodmark.session import build_session
from floodmark.storage.warehouse import Warehouse

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Huge pages make the JVM much faster on virtual machines; other systems ignore them.
            "spark.driver.extraJavaOptions": (
                "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
            ),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
            # Deliberately not UTC, to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium_warehouse(tmp_path_factory):
    """Share a warehouse for `medium_data`, so its features and models are built only once."""
    return str(tmp_path_factory.mktemp("medium"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force small inputs through the large-input code paths: salted keys and no table broadcast."""
    monkeypatch.setattr(joins, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 5)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
