"""Helpers for creating, combining and filtering DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # Each union re-analyses its whole subtree, so a balanced tree plans faster than a chain.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def create_local_df(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so reads need no Python worker."""
    if not rows:
        return create_empty_df(spark, schema)
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), names=struct_type.names), struct_type
    )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(columns: Iterable[str]) -> str:
    """Return a SQL predicate that no column is null. Unlike ``dropna``, it is pushed down."""
    return "(" + " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) + ")"
