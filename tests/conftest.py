"""Shared fixtures: one local Spark session, the test-data folder and a scratch checkpoint folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from eventkiln.session import build_session, ensure_checkpoint_dir

    s = build_session("local[8]", 8)
    s.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="eventkiln-test-", dir="/tmp"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def scratch(spark) -> str:
    from eventkiln.session import checkpoint_root

    return tempfile.mkdtemp(prefix="scratch-", dir=checkpoint_root(spark))
