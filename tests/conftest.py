"""Shared fixtures: one local session, the test-data folder, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import pytest

from freqboard.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    s = local_session("local[4]", shuffle_partitions=4, app="freqboard-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="freqboard-tests-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def tables_root():
    return data_root()
