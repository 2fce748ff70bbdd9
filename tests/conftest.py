"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from churnlens.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="churnlens-tests",
                            extra={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="churnlens-wh-")})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="churnlens-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="churnlens-test-")
