"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forgeboard.runtime.files import FileSystemClient, escape_glob
from forgeboard.runtime.session import is_local

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_scratch_dir_lock = Lock()

Materializer = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _scratch_dir_lock:
        if sc.getCheckpointDir() is None:
            root = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
            if root is None and not is_local(spark):
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="forgeboard-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique, empty directory under the scratch root and return its path."""
    folder = f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"
    return FileSystemClient(spark, folder).make_folder(folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint of ``rows`` to avoid recomputing it on every read."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stash(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table and read it back.

    Use this in loops instead of ``checkpoint``, which inherits its plan's size estimate. Estimates
    multiply at every join, so after a few iterations they are meaningless and slow to compute.
    """
    return _materialize_in(get_scratch_root(rows.sparkSession), rows)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``stash``, backed by a new directory that is deleted on exit."""
    folder = create_scratch_dir(spark, "work")
    try:
        yield partial(_materialize_in, folder)
    finally:
        FileSystemClient(spark, folder).remove(folder)


def materialize_with_metric(
    rows: DataFrame, metric_expr: str = "count(*)"
) -> tuple[DataFrame, float]:
    """Return ``stash(rows)`` and the value of a numeric SQL aggregate over it (0 if empty)."""
    materialized_df = stash(rows)
    return materialized_df, materialized_df.selectExpr(metric_expr).first()[0] or 0


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions inside the block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialize_in(folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/stash-{uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
