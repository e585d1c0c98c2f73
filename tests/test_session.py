"""Tests for shared scratch space and scoped session configuration."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest

from bibliomill.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    scoped_session,
    create_scratch_folder,
    shared_folder,
)
from bibliomill.streaming.base import create_stream_session


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert first != second
    assert Path(first.removeprefix("file:")).parent == Path(
        shared_folder(spark).removeprefix("file:")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_folder(mock_spark)


def test_materialize_uses_reliable_checkpoint(spark):
    lineage = materialize(spark.range(10)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage


def test_scoped_session_inherits_config_without_leaking_overrides(spark, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    scoped = scoped_session(spark, {"spark.sql.shuffle.partitions": 3})
    assert scoped.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert scoped.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_stream_session_preserves_caller_config(spark, settings):
    row_tracking_key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    settings({row_tracking_key: "true"})
    session = create_stream_session(spark, state_partitions=5)
    assert session.conf.get(row_tracking_key) == "true"
    assert session.conf.get("spark.sql.shuffle.partitions") == "5"
    assert "RocksDB" in session.conf.get("spark.sql.streaming.stateStore.providerClass")
