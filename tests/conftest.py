"""Shared fixtures for the Spark session and the test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from roamlake.graph import adjacency, paths
from roamlake.mobility import journeys
from roamlake.operators import components, joins, neighbours, timelines
from roamlake.session import build_session
from roamlake.sketches import similarity
from roamlake.social import nearby
from roamlake.sources.scratch import scratch_space
from tests.awkward import write_edge_case_tables
from tests.building import write_tables

SPARK_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    # Results must not depend on the session time zone or on Arrow batch boundaries.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
}


@pytest.fixture(scope="session")
def session() -> Iterator[SparkSession]:
    with build_session("roamlake tests", "local[*]", SPARK_SETTINGS) as spark_session:
        yield spark_session


@pytest.fixture
def spark(session: SparkSession) -> Iterator[SparkSession]:
    with scratch_space(session):
        yield session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), [])


@pytest.fixture
def everything_is_hot(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower every size threshold so that small inputs exercise the skew-handling code paths."""
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 4)
    monkeypatch.setattr(timelines, "ROWS_PER_SLICE", 12)
    monkeypatch.setattr(components, "LINKS_PER_MERGE", 1)
    monkeypatch.setattr(adjacency, "TARGETS_PER_ROW", 3)
    monkeypatch.setattr(journeys, "STAYS_PER_WINDOW", 5)
    monkeypatch.setattr(similarity, "MAX_RANKED_CHANNELS", 6)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(neighbours, "BOX_SIZE", 8)
    monkeypatch.setattr(nearby, "POINTS_PER_BUNDLE", 2)
    monkeypatch.setattr(paths, "HUB_CONTACTS", 3)


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request: pytest.FixtureRequest) -> str:
    """Parametrize over the test datasets, forcing skew handling for the edge-case dataset."""
    if request.param == "awkward":
        request.getfixturevalue("everything_is_hot")
    return request.getfixturevalue(f"{request.param}_tables")
