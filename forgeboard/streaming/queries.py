"""Named queries that replay historical exports through the streaming jobs, with restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from forgeboard.operators.frames import union_all
from forgeboard.plans.warehouse import Warehouse
from forgeboard.runtime.scratch import create_scratch_dir
from forgeboard.schemas import SOURCES
from forgeboard.sources.archive import unpack_deliveries, read_archive
from forgeboard.streaming import board, changes, counts, ingest, monitor, sessions
from forgeboard.streaming.job import catch_up_concurrently
from forgeboard.streaming.replay import replay


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each arriving CSV file into bronze exactly once and return per-file statistics."""
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse"))
    landing_dir = create_scratch_dir(spark, "landing")
    for _ in unpack_deliveries(read_archive(spark, data_dir), landing_dir):
        jobs = [ingest.csv_ingest(warehouse, landing_dir, source) for source in SOURCES]
        catch_up_concurrently(spark, jobs)
    bronze_dfs = [
        warehouse.read_bronze(source).selectExpr(
            "file_name",
            f"'{source.name}' AS table_name",
            f"{source.changed_at} AS time",
        )
        for source in SOURCES
    ]
    return (
        union_all(bronze_dfs)
        .groupBy("file_name", "table_name")
        .agg(expr("count(*) AS row_count"), expr("max(time) AS latest_time"))
    )


def stream_new_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream commits into silver, emitting each once even if it arrives late or is duplicated."""
    return replay(spark, data_dir, ingest.new_commits).result()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicate keys and rows at or before the high-water mark for each export."""
    return replay(spark, data_dir, monitor.quality_monitor).result()


def stream_issue_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever an issue is first seen, closed or reopened."""
    return replay(spark, data_dir, changes.issue_transitions).result()


def stream_repository_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 repository history, inserting late versions in event-time order."""
    return (
        replay(spark, data_dir, changes.repository_history)
        .result()
        .select(
            "full_name",
            "valid_from",
            "valid_to",
            "language",
            "license_name",
            "default_branch",
            "stargazers_count",
            "archived",
            "export_date",
        )
    )


def stream_pr_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each pull request version with the comment count from its matching issue record."""
    return replay(spark, data_dir, changes.pull_request_comments).result()


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily fact table from commit, pull request and issue streams."""
    return replay(spark, data_dir, counts.daily_activity).result()


def stream_sliding_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits and committers per repository in four-week windows starting every Monday."""
    return replay(spark, data_dir, counts.sliding_commits).result()


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the leaderboard after every export, advancing its rolling 30-day window."""
    return replay(spark, data_dir, board.leaderboard).result()


def stream_commit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each author's commits, updating existing sessions when late commits arrive."""
    return replay(spark, data_dir, sessions.commit_sessions).result()
