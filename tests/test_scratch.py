"""Tests that intermediate results go to the shared checkpoint directory, never to node-local disk."""

from unittest import mock

import pytest

from tallygate.runtime.dispatch import run_concurrently
from tallygate.runtime.folders import Folder
from tallygate.runtime.scratch import (
    materialize,
    materialize_scoped,
    release_materialized,
    allocate_scratch_folder,
)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (
        allocate_scratch_folder(spark, "test").path for _ in range(2)
    )
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path.startswith(checkpoint_dir) and first_path != second_path


def test_scratch_allocation_raises_on_cluster_without_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        allocate_scratch_folder(mock_spark, "test")


def test_cleanup_deletes_only_scoped_and_released_data(spark):
    upstream_df = materialize(spark.range(3), "earlier")
    files = []

    def build():
        (intermediate_df,) = run_concurrently(
            spark, lambda: materialize(upstream_df, "step")
        )
        files.extend(intermediate_df.inputFiles())
        return intermediate_df

    result_df = materialize_scoped(spark, build, "result")
    assert result_df.count() == upstream_df.count() == 3
    files.extend(result_df.inputFiles())
    release_materialized(result_df)
    assert files and not any(Folder(spark, file).exists() for file in files)
    with pytest.raises(KeyError):
        release_materialized(spark.read.parquet(*upstream_df.inputFiles()))
