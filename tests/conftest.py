"""Shared fixtures: a small Spark session, input datasets and temporary output locations."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from slotledger.operators import skew
from slotledger.session import build_session
from slotledger.sources.warehouse import Warehouse
from tests.builders import write_feeds
from tests.messy import make_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Use a zone with daylight saving time to verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        # Thousands of tiny queries run fastest on a small heap with the C2 JIT compiler disabled.
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xmn300m"
        ),
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session without auto-broadcast or partition coalescing, to get large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session", autouse=True)
def shipped_sampling():
    """Patch skew detection to find hot keys in small tables, and yield the original defaults."""
    defaults = {name: getattr(skew, name) for name in ("SAMPLE_SHARE", "MIN_HOT_ROWS")}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "SAMPLE_SHARE", 1.0)
        patch.setattr(skew, "MIN_HOT_ROWS", 10)
        yield defaults


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("messy"), **make_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def feeds(tmp_path_factory):
    """Return a factory that writes rows, keyed by table, to a new directory and returns its path."""
    return lambda **tables: write_feeds(tmp_path_factory.mktemp("feeds"), **tables)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
