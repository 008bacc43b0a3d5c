"""Shared fixtures: one local session and the folders of the sample tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from viewsync.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "viewsync-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not (session.conf.get("spark.checkpoint.dir", None)
            or sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"
