"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from hearthbook.sources.storage import scratch_space
from tests.awkward_book import EdgeCaseDataGenerator
from tests.support import build_local_session, write_source_tables

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_local_session()
    with scratch_space(session):
        yield session


@pytest.fixture(scope="session")
def small_book():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_book():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_book():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_book(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseDataGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("empty"))
