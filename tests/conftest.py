"""Shared pytest fixtures."""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from tests import awkward
from tidemark.operators import joins, sequences
from tidemark.session import create_session

settings.register_profile("repeatable", derandomize=True, deadline=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local session in a time zone with DST. Results must not depend on the session time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    base_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(base_dir, awkward.generate_tables())
    return str(base_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    base_dir = tmp_path_factory.mktemp("empty")
    awkward.write_tables(base_dir, {name: [] for name in awkward.SCHEMAS})
    return str(base_dir)


@pytest.fixture(scope="module")
def low_limits() -> Iterator[None]:
    """Lower the skew thresholds so that small groups trigger slicing and salting."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sequences, "SLICE_ROWS", 20)
        patch.setattr(joins, "HOT_KEY_ROWS", 20)
        yield


@pytest.fixture
def unbroadcast(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> SparkSession:
    """Return a session with broadcast joins and AQE disabled, so Spark does not handle skew automatically."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def deep_recursion() -> Iterator[None]:
    """Raise the recursion limit so that test helpers can traverse documents nested thousands of levels deep."""
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(20_000)
    yield
    sys.setrecursionlimit(original_limit)
