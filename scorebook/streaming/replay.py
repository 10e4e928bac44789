"""Replay stored tables through a stream in chunks, to backfill a live table or test restart recovery."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorebook.session import run_together, unsorted_writes
from scorebook.sources.filesystem import Folder
from scorebook.workspace import new_folder


def replay(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    order_col: Column,
    start_query: Callable[[str], StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Write all rows of ``tables`` to ``<landing_dir>/<table>`` in chunks ordered by the numeric ``order_col``.

    After each chunk, ``start_query(landing_dir)`` must resume the stream, which then runs until it has caught up.
    """
    landing_dir = Folder(spark, new_folder(spark, "landing"))

    def stage_chunks(table: str) -> None:
        df = tables[table]
        min_value, max_value = df.agg(F.min(order_col), F.max(order_col)).first()
        if min_value == max_value:
            df.write.parquet(f"{landing_dir.location}/held_back/{table}/instalment=1")
        else:
            chunk_id = F.least(
                F.width_bucket(
                    order_col, F.lit(min_value), F.lit(max_value), num_chunks
                ),
                F.lit(num_chunks),
            )
            df.withColumn("instalment", chunk_id).write.parquet(
                f"{landing_dir.location}/held_back/{table}", partitionBy="instalment"
            )
        landing_dir.create(table)

    with unsorted_writes(spark):
        run_together(spark, stage_chunks, tables)
    for chunk_id in range(1, num_chunks + 1):
        for table in tables:
            staged_path = f"held_back/{table}/instalment={chunk_id}"
            if landing_dir.exists(staged_path):
                landing_dir.rename(staged_path, f"{table}/{chunk_id}")
        start_query(landing_dir.location).awaitTermination()
