"""Streaming jobs that track state changes of issues, repositories and pull requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag

from forgeboard.operators.frames import all_not_null, union_all
from forgeboard.operators.newest import get_first_export_records, greatest_per_key
from forgeboard.operators.timelines import max_within_interval, with_next_time
from forgeboard.schemas import REPOSITORIES
from forgeboard.storage.table import Table
from forgeboard.streaming.job import StreamJob

_ISSUE_KEYS = ["repo_id", "issue_number"]
_MATCHES_SCHEMA = """repo_id string, pr_number bigint, updated_at timestamp_ntz, is_merged boolean,
                     comments int"""


def issue_transitions(raw_issues: DataFrame, folder: str) -> StreamJob:
    """Log an event when an issue is first seen, closed or reopened. Stale rows are ignored.

    Accepted updates that don't change the state are also logged, with a null transition, so a
    single append records both the events and each issue's ``updated_at`` high-water mark.
    """
    states_df = (
        raw_issues.where("NOT is_pull_request")
        .withColumnRenamed("repo_full_name", "repo_id")
        .selectExpr(
            *_ISSUE_KEYS,
            "export_date",
            "updated_at",
            "closed_at IS NOT NULL AS is_closed",
        )
        .where(all_not_null([*_ISSUE_KEYS, "updated_at"]))
    )
    schema = states_df.selectExpr("*", "string(NULL) AS transition").schema
    log_table = Table(
        states_df.sparkSession, f"{folder}/issue_log", _ISSUE_KEYS, schema=schema
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        log_table.append(
            _accepted_states(batch_df, log_table.read_matching(batch_df)), label
        )

    return StreamJob(
        states_df,
        write_batch,
        log_table,
        folder,
        lambda df: df.where("transition IS NOT NULL"),
    )


def _accepted_states(batch_df: DataFrame, logged_df: DataFrame) -> DataFrame:
    """Return the batch's states that are newer than all preceding ones, with their ``transition``.

    Each issue's window partition contains at most one row per export.
    """
    candidates_df = greatest_per_key(
        batch_df, [*_ISSUE_KEYS, "export_date"], ["updated_at"]
    )
    issue_window = Window.partitionBy(*_ISSUE_KEYS).orderBy(
        desc("held"), "export_date", "updated_at"
    )
    preceding_window = issue_window.rowsBetween(Window.unboundedPreceding, -1)
    transition_expr = """CASE WHEN was_closed IS NULL THEN 'first_seen'
                         WHEN is_closed AND NOT was_closed THEN 'closed'
                         WHEN was_closed AND NOT is_closed THEN 'reopened' END AS transition"""
    return (
        union_all(
            [logged_df.selectExpr(*batch_df.columns, "true AS held"), candidates_df]
        )
        .withColumn("last_update", F.max("updated_at").over(preceding_window))
        .where("last_update IS NULL OR updated_at > last_update")
        .withColumn("was_closed", lag("is_closed").over(issue_window))
        .where("held IS NULL")
        .selectExpr(*batch_df.columns, transition_expr)
    )


def repository_history(raw_repositories: DataFrame, folder: str) -> StreamJob:
    """Maintain an SCD Type 2 history with one version per repository and ``updated_at``.

    A late-arriving version shortens the validity interval of the preceding one.
    """
    repo_keys = list(REPOSITORIES.keys)
    version_keys = [*REPOSITORIES.keys, "valid_from"]
    states_df = raw_repositories.withColumnRenamed("updated_at", "valid_from")
    schema = states_df.selectExpr("*", "valid_from AS valid_to").schema
    history_table = Table(
        states_df.sparkSession, f"{folder}/repository_history", repo_keys, schema=schema
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        existing_df = history_table.read_matching(batch_df)
        versions_df = get_first_export_records(
            batch_df.unionByName(existing_df.drop("valid_to")), version_keys
        )
        history_df = with_next_time(versions_df, repo_keys, "valid_from", "valid_to")
        history_table.upsert(history_df.select(*existing_df.columns), label)

    return StreamJob(
        states_df.where(all_not_null(version_keys)), write_batch, history_table, folder
    )


def pull_request_comments(
    raw_pull_requests: DataFrame,
    raw_issues: DataFrame,
    folder: str,
    reach: timedelta = timedelta(hours=24),
) -> StreamJob:
    """Enrich each PR state with the maximum comment count of its issue records within ``reach``.

    Either side may arrive first. A stream-stream join would pair every state of a pull request with
    all of its issue records, so both sides are stored in one timeline table and searched instead.
    """
    spark = raw_issues.sparkSession
    pr_keys = ["repo_id", "pr_number"]
    state_keys = [*pr_keys, "updated_at"]
    timeline_table = Table(spark, f"{folder}/timeline", pr_keys)
    matches_table = Table(
        spark, f"{folder}/pull_request_comments", pr_keys, schema=_MATCHES_SCHEMA
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        agg_exprs = [F.max(name).alias(name) for name in ("is_merged", "entry")]
        timeline_table.append(batch_df.groupBy(*state_keys).agg(*agg_exprs), label)
        incoming_df = timeline_table.read_load(label)
        # The first batch is the entire timeline, so skip the lookup.
        affected_df = (
            timeline_table.read_matching(incoming_df)
            if timeline_table.version() > 1
            else incoming_df
        )
        enriched_df = max_within_interval(
            affected_df,
            pr_keys,
            "updated_at",
            "entry",
            reach,
            is_merged="max(is_merged)",
        )
        matched_df = enriched_df.where(all_not_null(["is_merged", "entry"]))
        matches_table.upsert(
            matched_df.select(*state_keys, "is_merged", "entry.comments"), label
        )

    common_cols = ["repo_full_name AS repo_id", "updated_at"]
    states_df = raw_pull_requests.selectExpr(
        *common_cols, "pr_number", "merged_at IS NOT NULL AS is_merged"
    )
    # The struct distinguishes an issue record with a null comment count from a missing record.
    pr_issues_df = raw_issues.where("is_pull_request").selectExpr(
        *common_cols, "issue_number AS pr_number", "struct(comments) AS entry"
    )
    combined_df = union_all([states_df, pr_issues_df]).where(all_not_null(state_keys))
    return StreamJob(combined_df, write_batch, matches_table, folder)
