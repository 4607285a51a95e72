"""Readers for the raw tables, which hold every exported row, typed but not cleaned."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from forgeboard.operators.frames import union_all
from forgeboard.runtime.files import FileSystemClient
from forgeboard.schemas import SOURCES, Source
from forgeboard.storage.table import Table

# By default, file streams ignore files a week older than the newest, dropping late-arriving data.
UNLIMITED_FILE_AGE = "36500d"


class Exports(NamedTuple):
    """One DataFrame per exported table, in ``SOURCES`` order."""

    repositories: DataFrame
    commits: DataFrame
    pull_requests: DataFrame
    issues: DataFrame

    def of(self, source: Source) -> DataFrame:
        return self[SOURCES.index(source)]

    def where(self, condition: Column | str) -> Exports:
        return Exports(*(df.where(condition) for df in self))


def raw_path(data_dir: str, source: Source) -> str:
    return f"{data_dir}/{source.name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read a raw table from a Parquet file or folder, optionally partitioned by export date.

    If ``data_dir`` is a warehouse, read the corresponding bronze table instead.
    """
    if FileSystemClient(spark, data_dir).glob(data_dir, "bronze"):
        return Table(
            spark, f"{data_dir}/bronze/{source.name}", schema=source.schema
        ).read()
    return spark.read.schema(source.schema).parquet(raw_path(data_dir, source))


def read_raw_stream(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read a raw table as a stream of the files added to its folder."""
    reader = spark.readStream.schema(source.schema).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    return reader.parquet(raw_path(data_dir, source))


def read_exports(spark: SparkSession, data_dir: str) -> Exports:
    return Exports(*(read_raw(spark, data_dir, source) for source in SOURCES))


def export_dates(*tables: DataFrame) -> list[date]:
    """Return the distinct export dates across all tables, in ascending order."""
    dates_df = union_all(df.select("export_date") for df in tables).distinct()
    return sorted(row.export_date for row in dates_df.collect())


def export_date_predicate(export_date: date) -> str:
    """Build a SQL predicate that selects the rows of one export."""
    return f"export_date = DATE '{export_date.isoformat()}'"


def list_export_batches(*tables: DataFrame) -> list[tuple[str, str]]:
    """Return a (load label, SQL predicate) pair for each export, oldest first.

    If all tables are empty, return one empty batch so that loading still creates the target.
    """
    batches = [
        (day.isoformat(), export_date_predicate(day)) for day in export_dates(*tables)
    ]
    return batches or [("empty", "false")]
