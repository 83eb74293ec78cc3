"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerlens.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="ledgerlens-test-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(master="local[4]", shuffle_partitions=4,
                            spark__checkpoint__dir=f"{scratch}/checkpoints",
                            spark__sql__warehouse__dir=f"{scratch}/warehouse",
                            spark__driver__memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
