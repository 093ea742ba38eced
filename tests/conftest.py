"""Shared fixtures: one local Spark session and the raw data folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).parent))


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root: Path) -> str:
    """The small copy with nulls, repeated rows and repeated keys, when present."""
    odd = data_root / "odd"
    if not odd.exists():
        pytest.skip("no odd data folder next to the scale folders")
    return str(odd)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("studyhall-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    """A new folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture()
def count_reads(spark):
    """Function that gives rows and a counter of how often one of them was read."""

    def counted(df):
        reads = spark.sparkContext.accumulator(0)

        def passed(parts):
            for part in parts:
                reads.add(part.num_rows)
                yield part

        return df.mapInArrow(passed, df.schema), reads

    return counted
