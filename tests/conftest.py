import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_dataset
from tests.support import write_dataset
from tillhouse.operators.sizing import BROADCAST_SETTING
from tillhouse.queries.dataset import Dataset
from tillhouse.session import settings, start_session
from tillhouse.sources.store import SMALL_PART_SETTING, Store
from tillhouse.text.scoring import Scorer


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose expressions that depend on the session time zone.
    session = start_session(
        "tillhouse-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample datasets")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "the store"))


@pytest.fixture
def as_if_large(spark):
    """Force the code paths for tables too large to broadcast or leave unpartitioned, and disable shuffle coalescing."""
    large_table_conf = {
        BROADCAST_SETTING: "0",
        SMALL_PART_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_conf):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


_THOROUGH_DATASETS = [
    pytest.param(name, marks=pytest.mark.thorough)
    for name in ("sample", "reshuffled", "empty")
]


@pytest.fixture(params=["awkward", *_THOROUGH_DATASETS])
def data_dir(request, tmp_path) -> str:
    """Return a dataset directory: edge cases with large-table settings, sample data, reseeded edge cases, or empty."""
    if request.param == "reshuffled":
        return write_edge_case_dataset(tmp_path / "other rows", seed=2)
    if request.param == "sample":
        return str(request.getfixturevalue("data_root") / "sf0.01")
    if request.param == "empty":
        return write_dataset(tmp_path / "empty")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def scorer(spark, awkward_dir) -> Scorer:
    """Return a scorer built from a small synthetic lexicon, language profiles and translation replies."""
    return Dataset(spark, awkward_dir).scorer()
