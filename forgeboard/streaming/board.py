"""Streaming job that republishes the leaderboard as exports arrive."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from forgeboard.models import gold, scoring
from forgeboard.operators.frames import union_all
from forgeboard.runtime.session import run_concurrently
from forgeboard.schemas import REPOSITORIES
from forgeboard.storage.loading import load_newest, load_replace
from forgeboard.storage.table import Table
from forgeboard.streaming.job import StreamJob

_LEADERBOARD_SCHEMA = """repo_id string, run_date date, commits_30d bigint, prs_merged_30d bigint,
                   unique_committers_30d bigint, avg_pr_close_hours_30d double,
                   score_global double, repo_rank bigint"""


def leaderboard(
    raw_repositories: DataFrame,
    raw_commits: DataFrame,
    raw_pull_requests: DataFrame,
    raw_issues: DataFrame,
    folder: str,
) -> StreamJob:
    """Overwrite the leaderboard after each micro-batch, as of the latest export date seen.

    That date never decreases, so days outside the scoring window are permanently rolled up. This
    limits the job's state to a month of activity plus one or two rows per repository.
    """
    spark = raw_repositories.sparkSession
    streams = (raw_commits, raw_pull_requests, raw_issues)
    events_df = gold.activity_events_from_bronze(*streams, keep=["export_date"])
    activity_table = Table(
        spark, f"{folder}/activity", schema=events_df.schema.toNullable()
    )
    repos_table = Table(spark, f"{folder}/repositories", REPOSITORIES.keys)
    leaderboard_table = Table(
        spark, f"{folder}/leaderboard", schema=_LEADERBOARD_SCHEMA
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        activity_df = activity_table.read().unionByName(batch_df.drop("repository"))
        latest_export = F.max("export_date").alias("export_date")
        as_of = activity_df.agg(latest_export).first()[0]
        if as_of is None:
            return
        aggregated_df = gold.preaggregate_events(
            scoring.collapse_old_events(activity_df, as_of), latest_export
        )
        repos_df = batch_df.where("repository IS NOT NULL").select("repository.*")
        writes = [
            partial(load_replace, activity_table, aggregated_df, label),
            partial(load_newest, repos_table, repos_df, REPOSITORIES.recency, label),
        ]
        run_concurrently(spark, writes)
        leaderboard_table.replace(
            _score_repositories(repos_table.read(), activity_table.read(), as_of), label
        )

    # Rows that produce no event must still advance the as-of date.
    export_date_dfs = [stream.select("export_date") for stream in streams]
    repo_snapshots_df = raw_repositories.selectExpr(
        "export_date", "struct(*) AS repository"
    )
    return StreamJob(
        union_all([events_df, repo_snapshots_df, *export_date_dfs]),
        write_batch,
        leaderboard_table,
        folder,
    )


def _score_repositories(
    repos_df: DataFrame, events_df: DataFrame, as_of: date
) -> DataFrame:
    recent_df = scoring.recent_activity_from_events(events_df, as_of)
    metrics_df = scoring.repo_metrics(
        gold.dim_repository(repos_df, as_of), recent_df
    ).select("repo_id", lit(as_of).alias("run_date"), *scoring.SCORED_METRICS)
    scores_df = scoring.scoring_repositories(metrics_df)
    return scores_df.select(*metrics_df.columns, "score_global", "repo_rank")
