"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from cdclake.session import build_session
    work = tempfile.mkdtemp(prefix="cdclake-tests-")
    session = build_session("local[4]", shuffle_partitions=8, checkpoint_dir=work)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")
