"""Shared fixtures: one local Spark session and the landed test folders.

The folder holding the sf0.001, sf0.01 and sf0.1 test tables comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    from lakeledger.session import get_session

    scratch = tempfile.mkdtemp(prefix="lakeledger-tests-")
    session = get_session(
        "local[4]",
        4,
        app="lakeledger-tests",
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")},
    )
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="lakeledger-run-")
