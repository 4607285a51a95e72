"""Helpers to create a Spark session, read its configuration and run actions concurrently."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Listing a table's month or bucket partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Every batch of a job runs the same plans, so let the batches reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SIZE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def create_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings; the caller sets master and sizing."""
    builder = SparkSession.builder.appName("forgeboard")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable by local Python workers, regardless of the working directory.

    On a cluster the package is installed on the executors, or shipped with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    project_root = str(Path(__file__).parents[2])
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local(spark) and project_root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, project_root])


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Used for compute-heavy stages with few input rows, whose partitions must not be coalesced.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parquet_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, or Zstandard, which unlike Snappy compresses hex IDs."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def estimated_bytes(rows: DataFrame) -> int:
    """Return the size estimate that the optimizer uses to decide whether to broadcast ``rows``."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return int(number) * _SIZE_UNITS[unit]


@contextmanager
def with_defaults(
    spark: SparkSession, defaults: dict[str, str | int]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to config keys that are not set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    All actions finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
