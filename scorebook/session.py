"""Spark session creation and job execution helpers."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")
Function = TypeVar("Function", bound=Callable)

# These settings don't affect results. Adaptive query execution sizes shuffle partitions and splits skewed joins.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_JOBS = 8

# By default a task reads up to 32 files, each of which may belong to a different partition.
MAX_OPEN_FILES = 40
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("scorebook").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's JVM, memory and local disk."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def run_together(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so that a small table doesn't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


@contextmanager
def unsorted_writes(*sessions: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so a task sorts only if it writes too many partitions.

    Sessions that already set their own writer limit are left unchanged.
    """
    unconfigured_sessions = [
        spark for spark in sessions if spark.conf.get(_OPEN_FILES_SETTING, None) is None
    ]
    for spark in unconfigured_sessions:
        spark.conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        yield
    finally:
        for spark in unconfigured_sessions:
            spark.conf.unset(_OPEN_FILES_SETTING)


def sent_with_tasks(function: Function) -> Function:
    """Register the function's module for pickling by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
