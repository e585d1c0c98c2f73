"""Shared fixtures for the local Spark session and sample library datasets."""

import os

import pytest

from bibliomill.session import CHECKPOINT_DIR_KEY, build_session
from tests.odd_library import generate_edge_case_tables, write_library

pytest.register_assert_rewrite("tests.support")


def sample_dir(name):
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    if session.conf.get(CHECKPOINT_DIR_KEY, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def library_dir():
    """Return the path of the 400-book dataset."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the path of the 4,000-book dataset, large enough that approximations are no longer exact."""
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Write a dataset of handcrafted edge cases."""
    return write_library(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def bare_dir(spark, tmp_path_factory):
    """Write a minimal dataset: one book with null content, and all other tables empty."""
    return write_library(
        tmp_path_factory.mktemp("bare"), {"book_files": [("/lib/10.txt", None)]}
    )


@pytest.fixture(params=["odd_dir", "library_dir"])
def any_dir(request):
    """Parametrize a test over the edge-case and standard datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session configuration for a single test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.getAll.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings):
    """Disable partition coalescing and automatic broadcast joins so small inputs run like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
