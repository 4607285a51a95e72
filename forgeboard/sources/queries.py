"""Named queries over the CSV files of an archived landing folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forgeboard.operators.frames import union_all
from forgeboard.runtime.scratch import create_scratch_dir
from forgeboard.runtime.session import run_concurrently
from forgeboard.schemas import COMMITS, SOURCES, Source
from forgeboard.sources import csv
from forgeboard.sources.archive import read_archive, restore_archive
from forgeboard.sources.csv_files import CsvFiles
from forgeboard.storage.table import Table


def read_csv_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all commit CSV exports as one typed table, handling differing columns and formats."""
    landing_dir = restore_archive(read_archive(spark, data_dir))
    commits_df = csv.read_csv_family(spark, landing_dir, COMMITS, expect=["verified"])
    return commits_df.select("file_name", *COMMITS.columns, "verified")


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records with the wrong field count or a value invalid for its column type."""

    def get_rejected_records(files: CsvFiles, source: Source) -> DataFrame:
        return csv.rejected_records(csv.parse_records(files, source), source)

    quarantine = Table(spark, create_scratch_dir(spark, "quarantine"))
    quarantine.replace(_union_across_sources(spark, data_dir, get_rejected_records))
    return quarantine.read().drop("record")


def csv_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's merged schema, including which columns appear in only some files."""
    return _union_across_sources(spark, data_dir, csv.schema_report)


def _union_across_sources(
    spark: SparkSession,
    data_dir: str,
    query_fn: Callable[[CsvFiles, Source], DataFrame],
) -> DataFrame:
    landing_dir = restore_archive(read_archive(spark, data_dir))

    def query_source(source: Source) -> DataFrame:
        return query_fn(
            CsvFiles.in_folder(spark, landing_dir, source.file_pattern), source
        )

    return union_all(
        run_concurrently(spark, [partial(query_source, source) for source in SOURCES])
    )
