"""Shared fixture: one local Spark session for the test run."""

from __future__ import annotations

import tempfile

import pytest

from leadwright.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="leadwright-test-"))
    yield s
    s.stop()
