"""Named queries for the ML models. Predictions are returned alongside actual outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from forgeboard.functions.calendar import midnight
from forgeboard.learning import outcomes, outlook, peers
from forgeboard.learning.language import infer_language
from forgeboard.learning.recommend import recommend
from forgeboard.models.queries import stg_commits
from forgeboard.operators.newest import get_latest_records
from forgeboard.periods import LAST_MONTH_START, QUARTER_START, RECENT_CREATION_CUTOFF
from forgeboard.reports.lifecycle import current_issues, current_pull_requests
from forgeboard.runtime.scratch import stash
from forgeboard.schemas import ISSUES, PULL_REQUESTS, REPOSITORIES
from forgeboard.sources.exports import read_exports, read_raw


def predict_pr_merge(
    spark: SparkSession, data_dir: str, cutoff: date = QUARTER_START
) -> DataFrame:
    """Predict the merge probability of each new pull request from historical ones."""
    pull_requests = current_pull_requests(read_raw(spark, data_dir, PULL_REQUESTS))
    return outcomes.merge_probability(
        pull_requests, stg_commits(spark, data_dir), cutoff
    )


def predict_issue_close_time(
    spark: SparkSession, data_dir: str, cutoff: date = QUARTER_START
) -> DataFrame:
    """Predict the hours to close each new issue from historical ones."""
    return outcomes.predict_issue_close_hours(
        current_issues(read_raw(spark, data_dir, ISSUES)), cutoff
    )


def predict_repo_dormancy(
    spark: SparkSession, data_dir: str, cutoff: date = QUARTER_START
) -> DataFrame:
    """Predict the probability that each active repository has no commits in the next quarter."""
    return outlook.dormancy_probability(stg_commits(spark, data_dir), cutoff)


def forecast_repo_commits(
    spark: SparkSession, data_dir: str, month: date = LAST_MONTH_START
) -> DataFrame:
    """Forecast each repository's monthly commit count as a leading indicator of its score."""
    return outlook.forecast_commits(stg_commits(spark, data_dir), month)


def cluster_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster repositories into six peer groups by commit, author, PR and issue counts."""
    return peers.peer_groups(peers.repository_sizes(read_exports(spark, data_dir)))


def recommend_repositories(
    spark: SparkSession, data_dir: str, cutoff: date = QUARTER_START
) -> DataFrame:
    """Recommend ten new repositories per author using collaborative filtering on commit history."""
    return recommend(stg_commits(spark, data_dir), cutoff)


def infer_missing_language(
    spark: SparkSession, data_dir: str, held_out_from: date = RECENT_CREATION_CUTOFF
) -> DataFrame:
    """Infer missing repository languages, also scoring the newest repositories as a holdout set."""
    is_holdout = col("created_at") >= midnight(held_out_from)
    repositories = stash(
        get_latest_records(read_raw(spark, data_dir, REPOSITORIES), REPOSITORIES)
        .withColumn("wanted", isnull("language") | is_holdout.eqNullSafe(True))
        .selectExpr(
            "full_name AS repo_id", "owner_login", "description", "language", "wanted"
        )
    )
    predictions = infer_language(
        repositories.where("NOT wanted"), repositories.where("wanted")
    )
    return predictions.selectExpr(
        "repo_id", "language AS known_language", "predicted_language"
    )
