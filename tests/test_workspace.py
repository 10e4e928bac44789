"""Intermediate results are materialized in the shared directory, which truncates their lineage."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from unittest.mock import Mock

import pytest

from scorebook.workspace import materialize, shared_folder


def session(master: str, configured_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = configured_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_directory_without_setting_checkpoint_dir():
    spark = session("yarn", "hdfs:///scratch/")
    assert shared_folder(spark) == "hdfs:///scratch"
    spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_directory(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session(master, None))


def test_size_estimates_do_not_grow_across_iterations(spark):
    df = spark.range(10, numPartitions=1)
    for _ in range(4):
        df = materialize(df.join(df, "id", "left"))
    assert all(
        shared_folder(spark).removeprefix("file:") in path for path in df.inputFiles()
    )
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain("cost")
    assert " B)" in explain_output.getvalue()
