"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession

from comparing import RUN_DATE, day

from segmentflow.functions import dates
from segmentflow.sources.schemas import CANONICAL_LOG


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("segmentflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(autouse=True)
def run_date(monkeypatch):
    """Reports without a run date take that of the test tables for today."""
    monkeypatch.setattr(dates, "today", lambda: RUN_DATE)


@pytest.fixture
def make_log(spark):
    """Build a canonical log from (user_id, scheme, segment, 'YYYY-MM-DD') tuples
    made up by each test."""

    def build(rows):
        full = [(u, t, s, day(d), dt.datetime(2020, 1, 1)) for (u, t, s, d) in rows]
        return spark.createDataFrame(full, CANONICAL_LOG)

    return build
