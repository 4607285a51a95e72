"""Silver layer: row-level cleaning of bronze, with no deduplication, trimming or case changes.

Where a model accepts ``keep``, it lists additional bronze columns to pass through.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forgeboard.functions.calendar import hours_between, hours_between_sql, weekday
from forgeboard.schemas import PULL_REQUESTS, REPOSITORIES, UNKNOWN, Source

# Silver truncates commit messages to this many characters; bronze retains the full text.
MAX_MESSAGE_LENGTH = 200


class View(NamedTuple):
    """A model computed on read, defined as SQL text so that it can be registered in a catalog."""

    source: Source
    condition: str
    columns: list[str]

    def of(self, raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        return raw.where(self.condition).selectExpr(*self.columns, *keep)

    def statement(self, raw_table: str) -> str:
        return (
            f"SELECT {', '.join(self.columns)} FROM {raw_table} WHERE {self.condition}"
        )


def repositories_view(as_of: date) -> View:
    columns = [
        "full_name AS repo_id",
        "owner_login",
        "license_name",
        "watchers_count",
        "default_branch",
        "has_wiki",
        "has_pages",
        "created_at",
        "updated_at",
        "pushed_at",
        "stargazers_count",
        "forks_count",
        "open_issues_count",
        "coalesce(description, 'No description') AS description",
        f"coalesce(language, '{UNKNOWN}') AS language",
        f"bigint(datediff(DATE '{as_of.isoformat()}', created_at)) AS repo_age_days",
    ]
    return View(REPOSITORIES, "NOT archived", columns)


def pull_requests_view() -> View:
    hours = hours_between_sql("created_at", "coalesce(merged_at, closed_at)")
    columns = [
        "repo_full_name AS repo_id",
        f"coalesce(user_login, '{UNKNOWN}') AS author_login",
        "pr_number",
        "created_at",
        "updated_at",
        "closed_at",
        "merged_at",
        "merged_at IS NOT NULL AS is_merged",
        "coalesce(draft, false) AS is_draft",
        f"{hours} AS time_to_close_hours",
    ]
    return View(PULL_REQUESTS, "pr_number IS NOT NULL", columns)


def stg_repositories(raw: DataFrame, as_of: date) -> DataFrame:
    """Return repositories where ``archived`` is false, with defaults and their age on ``as_of``."""
    return repositories_view(as_of).of(raw)


def stg_pull_requests(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return pull requests with a non-null number, adding merged/draft flags and hours to close.

    Time to close uses ``merged_at``, falling back to ``closed_at``.
    """
    return pull_requests_view().of(raw, keep)


def stg_commits(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return commits that have a SHA, with the authored weekday and hour and truncated message."""
    return raw.where("sha IS NOT NULL").select(
        expr("sha AS commit_sha"),
        expr("repo_full_name AS repo_id"),
        "committer_login",
        expr(f"coalesce(author_login, '{UNKNOWN}') AS author_login"),
        "author_date",
        "committer_date",
        weekday("author_date").alias("day_of_week"),
        expr("bigint(hour(author_date)) AS hour_of_day"),
        expr(f"left(message, {MAX_MESSAGE_LENGTH}) AS message"),
        *keep,
    )


def stg_issues(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return issues with a non-null number and ``is_pull_request`` false, adding hours to close."""
    return raw.where("issue_number IS NOT NULL AND NOT is_pull_request").select(
        expr("repo_full_name AS repo_id"),
        "issue_number",
        "comments",
        "created_at",
        "updated_at",
        "closed_at",
        "is_pull_request",
        hours_between("created_at", "closed_at").alias("time_to_close_hours"),
        *keep,
    )
