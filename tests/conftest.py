"""Shared fixtures: one local Spark session and the test dataset folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from metagame.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="metagame-test-")
    session = build_session("local[8]", app_name="metagame-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.sql.warehouse.dir": os.path.join(scratch, "spark-warehouse"),
        "spark.metagame.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="metagame-scratch-")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def dataset(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def small_dataset():
    return os.path.join(data_root(), "sf0.001")
