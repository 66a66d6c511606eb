"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os

import pytest

from fraudmart.operators.skew import HOT_KEY_ROWS_CONF
from fraudmart.session import session_builder
from tests import odd_bank
from tests.support import write_bank_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("fraudmart-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def slicing_spark(spark):
    """Return a session with a low hot-key threshold, so small inputs trigger skew handling."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, "20")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_bank_tables(tmp_path_factory.mktemp("odd"), **odd_bank.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_bank_tables(tmp_path_factory.mktemp("empty"))
