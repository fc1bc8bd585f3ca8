"""Shared fixtures: one local Spark session, a scratch warehouse, the test tables.

The folder holding the `sf0.001`, `sf0.01`, `sf0.1` and `odd` table sets comes
from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import pytest

from tickerbook.session import build_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    extra = {"spark.tickerbook.warehouse": str(scratch / "warehouse")}
    session = build_session("local[8]", 8, "tickerbook-tests", extra)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(scratch / "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def tiny() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")
