"""Shared fixtures: one local Spark session and the test-table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it must be set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest

from marketlens import build_session
from marketlens.sources.store import Store, load


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "8",
                                              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="marketlens-test-")


@pytest.fixture()
def new_store(spark, data_dir, workdir):
    """Makes stores, each with the named tables of the small test folder loaded."""
    def make(*names: str, buckets: int = 4) -> Store:
        label = f"t{uuid.uuid4().hex[:12]}"
        return load(Store(spark, label, f"{workdir}/{label}", buckets), f"{data_dir}/sf0.01", names)

    return make
