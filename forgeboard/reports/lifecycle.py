"""Lifecycle reports for pull requests and issues, based on their latest exported state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from forgeboard.functions.calendar import hours_between
from forgeboard.models import silver
from forgeboard.operators.joins import join_spread
from forgeboard.operators.newest import get_latest_records
from forgeboard.schemas import ISSUES, PULL_REQUESTS, UNKNOWN


def current_pull_requests(raw: DataFrame) -> DataFrame:
    """Return the latest record for each pull request in the silver schema."""
    return silver.stg_pull_requests(get_latest_records(raw, PULL_REQUESTS))


def current_issues(raw: DataFrame) -> DataFrame:
    """Return the latest record for each issue in the silver schema."""
    return silver.stg_issues(get_latest_records(raw, ISSUES))


def union_work_items(pull_requests: DataFrame, issues: DataFrame) -> DataFrame:
    """Union silver pull requests and issues, tagging each row with its ``entity_type``."""
    common_cols = ["repo_id", "created_at", "closed_at", "time_to_close_hours"]
    return pull_requests.selectExpr(
        "'pull_request' AS entity_type", *common_cols
    ).unionByName(issues.selectExpr("'issue' AS entity_type", *common_cols))


def close_time_percentiles(work_items: DataFrame) -> DataFrame:
    """Compute the exact median, 90th percentile (nearest rank) and maximum hours to close.

    Values are derived from a histogram of whole hours, whose size depends only on the time span.
    """
    histogram = (
        work_items.where("closed_at >= created_at")
        .groupBy(
            "repo_id",
            "entity_type",
            hours_between("created_at", "closed_at").alias("hours"),
        )
        .count()
    )
    window = Window.partitionBy("repo_id", "entity_type")
    return (
        histogram.withColumns(
            {
                "reached": F.sum("count").over(window.orderBy("hours")),
                "closed_count": F.sum("count").over(window),
            }
        )
        .groupBy("repo_id", "entity_type", "closed_count")
        .agg(
            expr(
                "min(hours) FILTER (WHERE 100 * reached >= 50 * closed_count) AS p50_hours"
            ),
            expr(
                "min(hours) FILTER (WHERE 100 * reached >= 90 * closed_count) AS p90_hours"
            ),
            expr("max(hours) AS max_hours"),
        )
    )


def open_backlog(work_items: DataFrame) -> DataFrame:
    """Compute the end-of-day backlog for each day on which a work item was opened or closed."""
    events = work_items.where(
        "coalesce(closed_at, created_at) >= created_at"
    ).selectExpr(
        "repo_id",
        "entity_type",
        "stack(2, date(created_at), true, date(closed_at), false) AS (activity_date, opens)",
    )
    cumulative_window = Window.partitionBy("repo_id", "entity_type").orderBy(
        "activity_date"
    )
    return (
        events.where("activity_date IS NOT NULL")
        .groupBy("repo_id", "entity_type", "activity_date")
        .agg(expr("count_if(opens) AS opened"), expr("count_if(NOT opens) AS closed"))
        .withColumn("backlog", expr("sum(opened - closed)").over(cumulative_window))
    )


def with_newcomer_flag(pull_requests: DataFrame, commits: DataFrame) -> DataFrame:
    """Add ``is_newcomer``, true if the author had no prior commits in the repository."""
    join_keys = ["repo_id", "author_login"]
    first_commits = (
        commits.where(f"author_login <> '{UNKNOWN}'")
        .groupBy(*join_keys)
        .agg(F.min("author_date").alias("first_commit_at"))
    )
    return join_spread(pull_requests, first_commits, join_keys, "left").selectExpr(
        *pull_requests.columns,
        "(first_commit_at < created_at) IS NOT TRUE AS is_newcomer",
    )


def newcomer_outcomes(pull_requests: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute pull request merge ratios per repository for newcomers and existing contributors."""
    valid_prs = pull_requests.where(
        f"created_at IS NOT NULL AND author_login <> '{UNKNOWN}'"
    )
    return (
        with_newcomer_flag(valid_prs, commits)
        .groupBy("repo_id", "is_newcomer")
        .agg(
            expr("count(*) AS prs"),
            expr("count_if(is_merged) AS prs_merged"),
            expr("count(DISTINCT author_login) AS authors"),
        )
        .selectExpr("*", "prs_merged / prs AS merge_ratio")
    )
