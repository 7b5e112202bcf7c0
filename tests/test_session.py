"""Tests for Spark session configuration and the shared working folder."""

from types import SimpleNamespace

import pytest

from tillwatch.session import temporary_defaults
from tillwatch.sources.workspace import unique_folder_path, get_shared_folder


def test_temporary_defaults_preserve_explicit_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.minPartitionNum"
    with temporary_defaults(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_folder_paths_are_unique_and_under_shared_folder(spark):
    assert unique_folder_path(spark, "lake").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert unique_folder_path(spark, "lake") != unique_folder_path(spark, "lake")


def test_cluster_without_shared_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
