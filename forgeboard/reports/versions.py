"""Reports built on the SCD Type 2 repository history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count_distinct, desc, expr, row_number

from forgeboard.functions.calendar import midnight
from forgeboard.operators.joins import join_salted

LOGGED_ATTRIBUTES = (
    "language",
    "license_name",
    "default_branch",
    "description",
    "archived",
)


def build_change_log(
    history: DataFrame, attributes: Sequence[str] = LOGGED_ATTRIBUTES
) -> DataFrame:
    """Return one row for each attribute that changed between consecutive versions."""
    window_spec = "PARTITION BY full_name ORDER BY valid_from"
    stack_args = ", ".join(
        f"'{name}', string(old_{name}), string({name})" for name in attributes
    )
    return (
        history.selectExpr(
            "*",
            f"row_number() OVER ({window_spec}) AS version",
            *[f"lag({name}) OVER ({window_spec}) AS old_{name}" for name in attributes],
        )
        .where("version > 1")
        .selectExpr(
            "full_name AS repo_id",
            "valid_from AS changed_at",
            f"stack({len(attributes)}, {stack_args}) AS (attribute, old_value, new_value)",
        )
        .where("old_value IS DISTINCT FROM new_value")
    )


def activity_by_version(history: DataFrame, commits: DataFrame) -> DataFrame:
    """Count distinct commits and committers within each version's validity interval."""
    versions = history.selectExpr(
        "full_name AS repo_id", "valid_from", "valid_to", "language", "archived"
    )
    valid_at_commit = "committer_date >= valid_from AND (valid_to IS NULL OR committer_date < valid_to)"
    counts = (
        join_salted(commits, versions, ["repo_id"], condition=valid_at_commit)
        .groupBy("repo_id", "valid_from")
        .agg(
            count_distinct("commit_sha").alias("commits"),
            count_distinct("committer_login").alias("committers"),
        )
    )
    versions_with_counts = versions.join(counts, ["repo_id", "valid_from"], "left")
    return versions_with_counts.fillna(0, ["commits", "committers"])


def star_growth_leaders(history: DataFrame, since: date, top_n: int = 100) -> DataFrame:
    """Return the non-archived repositories that gained the most stars since the given date."""
    valid_at_start = "valid_from <= since AND (valid_to IS NULL OR valid_to > since)"
    current_and_not_archived = "valid_to IS NULL AND NOT archived"
    growth = (
        history.withColumn("since", midnight(since))
        .groupBy(expr("full_name AS repo_id"))
        .agg(
            expr(
                f"max(stargazers_count) FILTER (WHERE {valid_at_start}) AS stars_then"
            ),
            expr(
                f"max(stargazers_count) FILTER (WHERE {current_and_not_archived}) AS stars_now"
            ),
        )
        .selectExpr("*", "bigint(stars_now) - stars_then AS stars_gained")
        .where("stars_gained IS NOT NULL")
    )
    sort_order = [desc("stars_gained"), "repo_id"]
    # The unpartitioned window runs after the limit, so it only processes the top N rows.
    position = row_number().over(Window.orderBy(*sort_order)).cast("bigint")
    return (
        growth.orderBy(*sort_order).limit(top_n).select(position.alias("position"), "*")
    )
