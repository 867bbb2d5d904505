"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from finclose.operators import joins
from finclose.session import build_session
from tests.awkward_books import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Small memory pages and a larger codegen cache speed up the suite's thousands of tiny queries.
        "spark.buffer.pageSize": "2m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Use a half-hour offset with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("finclose tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_books() -> str:
    """Return an input directory with three years of synthetic accounting data (about 40,000 postings)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample folder sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_books(tmp_path_factory) -> str:
    """Return a small input directory with nulls, duplicates, ties, cycles and extreme values."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward_books"))


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins and lower the AQE thresholds so that partitions are treated as skewed."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)
