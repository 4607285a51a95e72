"""Predict the outcomes of new pull requests and issues."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from forgeboard.functions.calendar import midnight
from forgeboard.learning.fitting import classify, regress, with_target_encoding
from forgeboard.reports.lifecycle import with_newcomer_flag
from forgeboard.runtime.scratch import materialize_with_metric
from forgeboard.schemas import UNKNOWN


def merge_probability(
    pull_requests: DataFrame, commits: DataFrame, cutoff: date
) -> DataFrame:
    """Predict merge probability at creation for closed PRs created on or after ``cutoff``.

    Trains a logistic regression on PRs closed before the cutoff. Features are the target-encoded
    repository and author, plus flags for first-time contributors, drafts and unknown authors.
    """
    examples = (
        pull_requests.withColumn("cutoff", midnight(cutoff))
        .where("created_at IS NOT NULL AND closed_at IS NOT NULL")
        .where("created_at >= cutoff OR closed_at < cutoff")
        .selectExpr(
            "repo_id",
            "pr_number",
            "author_login",
            "created_at",
            "is_draft",
            "is_merged",
            "if(created_at < cutoff, double(is_merged), NULL) AS label",
        )
    )
    examples, merge_rate = materialize_with_metric(
        with_newcomer_flag(examples, commits), "avg(label)"
    )
    examples = with_target_encoding(
        examples, "repo_id", "repo_effect", merge_rate, caution=10
    )
    examples = with_target_encoding(
        examples, "author_login", "author_effect", merge_rate, caution=10
    )
    is_unknown_author = f"author_login = '{UNKNOWN}'"
    features = [
        "repo_effect",
        "author_effect",
        "is_newcomer",
        "is_draft",
        is_unknown_author,
    ]
    return classify(examples, features).selectExpr(
        "repo_id", "pr_number", "is_merged", "estimate AS merge_probability"
    )


def predict_issue_close_hours(issues: DataFrame, cutoff: date) -> DataFrame:
    """Predict hours to close, as of creation, for closed issues created on or after ``cutoff``.

    Trains a linear regression of ln(1 + hours) on issues closed before the cutoff. Features are the
    target-encoded repository and owner, plus a flag for issues opened on a weekend.
    """
    examples = (
        issues.withColumn("cutoff", midnight(cutoff))
        .where(
            "closed_at >= created_at AND (created_at >= cutoff OR closed_at < cutoff)"
        )
        .selectExpr(
            "repo_id",
            "issue_number",
            "substring_index(repo_id, '/', 1) AS owner",
            "weekday(created_at) >= 5 AS at_weekend",
            "time_to_close_hours AS actual_hours",
            "if(closed_at < cutoff, log1p(time_to_close_hours), NULL) AS label",
        )
    )
    examples, mean_log_hours = materialize_with_metric(examples, "avg(label)")
    examples = with_target_encoding(
        examples, "repo_id", "repo_effect", mean_log_hours, caution=2
    )
    examples = with_target_encoding(
        examples, "owner", "owner_effect", mean_log_hours, caution=10
    )
    return regress(examples, ["repo_effect", "owner_effect", "at_weekend"]).selectExpr(
        "repo_id",
        "issue_number",
        "actual_hours",
        "expm1(greatest(estimate, 0)) AS predicted_hours",
    )
