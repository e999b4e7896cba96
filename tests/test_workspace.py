"""Tests for caching and for storing intermediate data in a folder shared by all executors."""

from unittest.mock import Mock

import pytest

from tabulant.workspace import (
    SHARED_FOLDER_SETTING,
    new_folder,
    persisted,
    shared_folder,
)


def mock_cluster_session(settings):
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    return Mock(conf=settings, sparkContext=spark_context)


def test_new_folder_returns_unique_path_under_shared_folder():
    session = mock_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///scratch/"})
    first_path = new_folder(session, "job")
    second_path = new_folder(session, "job")
    assert first_path.startswith("hdfs:///scratch/job-") and first_path != second_path


def test_cluster_never_falls_back_to_local_folder():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(mock_cluster_session({}))


def test_nested_persisted_unpersists_only_on_outer_exit(spark):
    df = spark.range(5)
    with persisted(df):
        with persisted(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
