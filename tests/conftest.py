"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os

import pytest

from tablepipes.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("spark")
    session = build_session("local[*]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": str(work / "checkpoints"),
                                   "spark.sql.warehouse.dir": str(work / "warehouse")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and the small odd-row copy)."""
    return os.environ["TEST_DATA_DIR"]
