"""Store intermediate results in the cluster's shared directory, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from scorebook.session import runs_in_one_process

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, only a local session falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not runs_in_one_process(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="scorebook-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str = "staged") -> DataFrame:
    """Write ``rows`` to Parquet and read them back, to reuse the result or truncate lineage in a loop.

    Downstream joins are then planned from the actual data size. ``DataFrame.checkpoint`` would instead carry over
    the original plan's size estimate, which compounds with every iteration until query planning stalls.
    """
    spark = rows.sparkSession
    path = new_folder(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
