"""Leaderboard reports: history, alternative scoring, and breakdowns by language and owner."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, explode, expr, lit, row_number

from forgeboard.functions.calendar import date_array
from forgeboard.functions.logins import is_bot
from forgeboard.models import gold
from forgeboard.models.lineage import Models
from forgeboard.models.scoring import (
    CRITERIA,
    RECENT_DAYS,
    SCORED_METRICS,
    DEFAULT_SCORING_CONFIG,
    ScoringConfig,
    recent_activity,
    repo_metrics,
    score_and_rank,
)
from forgeboard.operators.frames import union_all
from forgeboard.operators.newest import greatest_per_key
from forgeboard.operators.ranking import ntile_ranges
from forgeboard.runtime.scratch import checkpoint
from forgeboard.schemas import REPOSITORIES
from forgeboard.sources.exports import Exports, export_dates


def leaderboard_history(exports: Exports) -> DataFrame:
    """Return the leaderboard as of each repository export, with rank changes between exports.

    All run dates are scored together to avoid rescanning the raw tables for each one.
    """
    run_dates = date_array(export_dates(exports.repositories))
    metrics = metrics_by_run(exports, run_dates)
    window = Window.partitionBy("repo_id").orderBy(
        array_position(run_dates, col("run_date"))
    )
    return (
        score_and_rank(metrics, groups=["run_date"])
        .select("run_date", "repo_id", "score_global", "repo_rank")
        .withColumn(
            "previous_rank", F.max("repo_rank").over(window.rangeBetween(-1, -1))
        )
        .selectExpr("*", "previous_rank - repo_rank AS rank_change")
    )


def metrics_by_run(exports: Exports, run_dates: Column) -> DataFrame:
    """Compute each repository's point-in-time star count and metrics for each ``run_date``."""
    repos = _unarchived_repositories_by_run(exports.repositories, run_dates)
    return checkpoint(
        repo_metrics(repos, _recent_metrics_by_run(exports, run_dates), ["run_date"])
    )


def compare_rules(metrics: DataFrame, config: ScoringConfig) -> DataFrame:
    """Return buckets, score and rank under ``config``, alongside the default config's rank."""
    metrics = checkpoint(metrics.select("repo_id", *SCORED_METRICS))
    bucket_cols = [f"rank_{name}" for name in CRITERIA]
    custom = score_and_rank(metrics, config).select(
        "repo_id", *bucket_cols, "score_global", "repo_rank"
    )
    standard = score_and_rank(metrics).selectExpr(
        "repo_id", "repo_rank AS standard_rank"
    )
    return custom.join(standard, "repo_id")


def score_ranges(
    metrics: DataFrame, config: ScoringConfig = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Return each score with its lower and upper bounds across all possible tie-breaks.

    Buckets are equal-sized, so tied metrics can be split across buckets by repository name. A wide
    range means that a repository's score depends heavily on tie-breaking.
    """
    metrics = checkpoint(metrics.select("repo_id", *SCORED_METRICS))
    weight = lit(list(config.weights))[col("measure")]
    bucket_cols = {
        "score_global": "bucket",
        "lowest_score": "lowest",
        "highest_score": "highest",
    }
    scores = [
        (F.sum(weight * (col(bucket_col) - 1)) * 100.0 / config.max_points).alias(name)
        for name, bucket_col in bucket_cols.items()
    ]
    ranges = ntile_ranges(
        metrics, "repo_id", config.measures().values(), config.buckets
    )
    return ranges.groupBy("repo_id").agg(*scores)


def leaderboard_excluding_bots(exports: Exports, as_of: date) -> DataFrame:
    """Compare the standard leaderboard with one that excludes bot commits and pull requests.

    Repositories with only bot activity are kept, with null ``human_score`` and ``human_rank``.
    """
    human_exports = exports._replace(
        commits=exports.commits.where(f"{is_bot('author_login')} IS NOT TRUE"),
        pull_requests=exports.pull_requests.where(
            f"{is_bot('user_login')} IS NOT TRUE"
        ),
    )
    activity = union_all(
        Models(variant, as_of).recent_activity.withColumn("human", lit(human_only))
        for human_only, variant in ((True, human_exports), (False, exports))
    )
    repos = gold.dim_repository(exports.repositories, as_of).select("repo_id")
    metrics = checkpoint(
        activity.join(repos, "repo_id").select("human", "repo_id", *SCORED_METRICS)
    )
    return (
        score_and_rank(metrics, groups=["human"])
        .groupBy("repo_id")
        .agg(
            expr("max(score_global) FILTER (WHERE human) AS human_score"),
            expr("max(repo_rank) FILTER (WHERE human) AS human_rank"),
            expr("max(score_global) FILTER (WHERE NOT human) AS standard_score"),
            expr("max(repo_rank) FILTER (WHERE NOT human) AS standard_rank"),
        )
    )


def top_by_language(scores: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` repositories per language, with each language's repository count.

    Filtering on the row number lets each task keep only its local ``top_n`` before the shuffle.
    """
    window = Window.partitionBy("language").orderBy("repo_rank", "repo_id")
    top_repos = scores.withColumn("place", row_number().over(window)).where(
        f"place <= {top_n}"
    )
    repo_counts = scores.groupBy("language").agg(expr("count(*) AS language_repos"))
    return top_repos.join(repo_counts, "language").selectExpr(
        "language",
        "bigint(place) AS position",
        "repo_id",
        "score_global",
        "repo_rank",
        "language_repos",
    )


def owner_scorecard(scores: DataFrame) -> DataFrame:
    """Aggregate scored repositories by owner, including each owner's top-ranked repository."""
    merge_ratio = (
        "try_divide(sum(total_merged_lifetime), sum(total_prs_lifetime_lifetime))"
    )
    return scores.groupBy("owner_login").agg(
        expr("count(*) AS repos"),
        expr("coalesce(sum(stars_count), 0) AS stars"),
        expr("sum(commits_30d) AS commits_30d"),
        expr(f"coalesce({merge_ratio}, 0D) AS pr_merge_ratio"),
        expr("avg(score_global) AS avg_score"),
        expr("min(repo_rank) AS best_rank"),
        expr("min(struct(repo_rank, repo_id)).repo_id AS best_repo"),
    )


def _rows_as_of_runs(df: DataFrame, run_dates: Column) -> DataFrame:
    """Explode each row into one row per ``run_date`` on or after its export date."""
    return df.withColumn("run_date", explode(run_dates)).where(
        "export_date <= run_date"
    )


def _unarchived_repositories_by_run(
    repositories: DataFrame, run_dates: Column
) -> DataFrame:
    """Return repositories whose latest record as of each run date is not archived."""
    deduplicated = greatest_per_key(
        repositories, ["full_name", "export_date"], ["updated_at"]
    )
    # Exports never tie, so drop the tie-breaker columns before exploding by run date.
    states = deduplicated.select(
        "full_name", *REPOSITORIES.recency, "archived", "stargazers_count"
    )
    states_by_run = _rows_as_of_runs(states, run_dates)
    latest = greatest_per_key(
        states_by_run, ["run_date", "full_name"], REPOSITORIES.recency
    )
    unarchived = latest.where("NOT archived")
    return unarchived.selectExpr(
        "run_date", "full_name AS repo_id", "stargazers_count AS stars_count"
    )


def _recent_metrics_by_run(exports: Exports, run_dates: Column) -> DataFrame:
    """Compute metrics for every repository with any activity as of each run date."""
    activity_tables = exports.commits, exports.pull_requests, exports.issues
    events = gold.activity_events_from_bronze(*activity_tables, keep=["export_date"])
    # Each event is replicated only to the one or two runs whose lookback window contains it.
    # Lifetime totals are computed from one pre-aggregated row per repository and export.
    recent_events = _rows_as_of_runs(events, run_dates).where(
        f"activity_date >= run_date - {RECENT_DAYS}"
    )
    fact = gold.daily_activity(recent_events, ["run_date"])
    recent_metrics = recent_activity(fact, col("run_date"), groups=["run_date"])
    lifetime_cols = {
        "total_prs_lifetime_lifetime": "prs_opened",
        "total_merged_lifetime": "prs_merged",
        "total_issues_lifetime": "issues_opened",
        "total_issues_closed_lifetime": "issues_closed",
    }
    export_totals = events.groupBy("repo_id", "export_date").agg(
        *[F.sum(measure).alias(name) for name, measure in lifetime_cols.items()]
    )
    return (
        _rows_as_of_runs(export_totals, run_dates)
        .groupBy("run_date", "repo_id")
        .agg(*[F.sum(name).alias(name) for name in lifetime_cols])
        .join(recent_metrics.drop(*lifetime_cols), ["run_date", "repo_id"], "left")
        .fillna(
            0,
            ["commits_30d", "prs_merged_30d", "unique_committers_30d", *lifetime_cols],
        )
    )
