"""Streaming ingestion into the bronze and silver layers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from forgeboard.models.silver import stg_commits
from forgeboard.operators.newest import get_first_export_records
from forgeboard.plans.warehouse import Warehouse
from forgeboard.runtime.scratch import working_space
from forgeboard.schemas import COMMITS, Source
from forgeboard.sources import csv
from forgeboard.sources.csv_files import CsvFiles, read_records
from forgeboard.storage.table import Table
from forgeboard.streaming.job import StreamJob


def csv_ingest(warehouse: Warehouse, landing_dir: str, source: Source) -> StreamJob:
    """Append valid records from each new CSV file to bronze, and quarantine invalid ones."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with working_space(warehouse.spark) as materialize:
            parsed_df = materialize(csv.parse_records(CsvFiles(batch_df), source))
            warehouse.rejected(source).append(
                csv.rejected_records(parsed_df, source), label
            )
            warehouse.bronze(source).append(csv.valid_records(parsed_df), label)

    raw_df = read_records(warehouse.spark, landing_dir, source.file_pattern, watch=True)
    folder = f"{warehouse.root}/streams/{source.name}"
    return StreamJob(raw_df, write_batch, warehouse.bronze(source), folder)


def new_commits(raw_commits: DataFrame, folder: str) -> StreamJob:
    """Append deduplicated commits to silver, keeping each one's first export, however late it is."""
    spark = raw_commits.sparkSession
    clean_commits = partial(stg_commits, keep=["export_date"])
    table = Table(
        spark,
        f"{folder}/stg_commits",
        ["commit_sha"],
        schema=clean_commits(raw_commits).schema,
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        existing_df = table.read_matching(batch_df.selectExpr("sha AS commit_sha"))
        deduplicated_df = clean_commits(
            get_first_export_records(batch_df, COMMITS.keys, ["committer_date"])
        )
        table.append(
            deduplicated_df.join(existing_df, "commit_sha", "left_anti"), label
        )

    return StreamJob(raw_commits.where("sha IS NOT NULL"), write_batch, table, folder)
