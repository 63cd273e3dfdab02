import os
from pathlib import Path

import pytest

from patronage.operators import lookup
from patronage.session import build_session
from patronage.sources import store
from tests.awkward import generate_edge_case_tables
from tests.support import CLUSTER_LIKE_SETTINGS, session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST to expose results that depend on the session time zone.
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def as_on_a_cluster(spark):
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture
def with_tight_limits(monkeypatch):
    """Lower limits so a few small batches saturate the Bloom filter and trigger compaction, as happens at scale."""
    monkeypatch.setattr(lookup, "_WORD_INDEX_BITS", 1)
    monkeypatch.setattr(store, "MAX_FOLDERS", 1)
