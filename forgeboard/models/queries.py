"""Named queries that build each model from a directory of raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgeboard.models import gold, silver
from forgeboard.models.lineage import Models
from forgeboard.periods import QUARTER_END
from forgeboard.schemas import COMMITS, ISSUES, PULL_REQUESTS, REPOSITORIES
from forgeboard.sources.exports import read_exports, read_raw


def stg_repositories(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_END
) -> DataFrame:
    """Return non-archived repository rows, with defaults filled in and their age in days."""
    return silver.stg_repositories(read_raw(spark, data_dir, REPOSITORIES), as_of)


def stg_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commits with a non-null SHA, adding weekday and hour and truncating the message."""
    return silver.stg_commits(read_raw(spark, data_dir, COMMITS))


def stg_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PRs with a non-null number, adding merged/draft flags and hours to merge or close."""
    return silver.stg_pull_requests(read_raw(spark, data_dir, PULL_REQUESTS))


def stg_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issues with a non-null number, excluding pull requests and adding hours to close."""
    return silver.stg_issues(read_raw(spark, data_dir, ISSUES))


def dim_repository(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_END
) -> DataFrame:
    """Return the current attributes of every non-archived repository."""
    return gold.dim_repository(read_raw(spark, data_dir, REPOSITORIES), as_of)


def dim_contributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's first contribution time, repository count and total commits and PRs."""
    return gold.dim_contributor(
        stg_commits(spark, data_dir), stg_pull_requests(spark, data_dir)
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for the five years up to the latest repository export date."""
    latest_export = read_raw(spark, data_dir, REPOSITORIES).selectExpr(
        "max(export_date)"
    )
    return gold.build_dim_date_until(latest_export)


def fact_repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate commits, committers, PRs, issues and time to close per repository and day."""
    silver_dfs = [
        model(spark, data_dir) for model in (stg_commits, stg_pull_requests, stg_issues)
    ]
    return gold.fact_repo_activity(*silver_dfs)


def recent_activity(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_END
) -> DataFrame:
    """Return each repository's 30-day activity metrics and lifetime totals."""
    return Models(read_exports(spark, data_dir), as_of).recent_activity


def repo_metrics(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_END
) -> DataFrame:
    """Return each repository's attributes, activity, merge ratio and resolution ratio."""
    return Models(read_exports(spark, data_dir), as_of).repo_metrics


def scoring_repositories(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_END
) -> DataFrame:
    """Score (0 to 100) and rank every repository in ``dim_repository`` that has any activity."""
    return Models(read_exports(spark, data_dir), as_of).scoring_repositories
