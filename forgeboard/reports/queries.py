"""Named report queries that run against a directory of raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgeboard.models import gold, scoring
from forgeboard.models.lineage import Models
from forgeboard.models.queries import (
    repo_metrics,
    stg_commits,
    stg_issues,
    stg_pull_requests,
)
from forgeboard.operators.history import replay_history
from forgeboard.periods import QUARTER_END, QUARTER_START
from forgeboard.plans.warehouse import Warehouse
from forgeboard.reports import (
    activity,
    contributors,
    estimates,
    leaderboards,
    lifecycle,
    versions,
)
from forgeboard.reports.backtest import backtest
from forgeboard.runtime.scratch import create_scratch_dir
from forgeboard.schemas import COMMITS, ISSUES, PULL_REQUESTS, REPOSITORIES
from forgeboard.sources.exports import read_exports, read_raw
from forgeboard.storage.table import Table

PERCENTILE_RULE = scoring.ScoringConfig(
    buckets=100, weights=(3, 3, 2, 2), missing_reaction_worst=True
)


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard as of each export date, with each repository's rank change."""
    return leaderboards.leaderboard_history(read_exports(spark, data_dir))


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest scores, score components and stars as predictors of the next 30 days' commits."""
    return backtest(read_exports(spark, data_dir))


def scoring_custom_weights(
    spark: SparkSession,
    data_dir: str,
    as_of: date = QUARTER_END,
    rule: scoring.ScoringConfig = PERCENTILE_RULE,
) -> DataFrame:
    """Return scores using custom buckets, weights and null ordering, with the standard rank."""
    return leaderboards.compare_rules(repo_metrics(spark, data_dir, as_of), rule)


def score_tie_ranges(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_END
) -> DataFrame:
    """Return each repository's minimum and maximum score under any tie-breaking order."""
    return leaderboards.score_ranges(repo_metrics(spark, data_dir, as_of))


def leaderboard_without_bots(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_END
) -> DataFrame:
    """Return scores and ranks excluding bot activity, alongside the standard ones."""
    return leaderboards.leaderboard_excluding_bots(read_exports(spark, data_dir), as_of)


def leaderboard_by_language(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_END
) -> DataFrame:
    """Return the ten highest-scoring repositories for each language."""
    return leaderboards.top_by_language(
        _scores_with_attributes(spark, data_dir, as_of, "language")
    )


def owner_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_END
) -> DataFrame:
    """Summarize each owner's size, recent commits, merge ratio, mean score and top repository."""
    attributes = (
        "owner_login",
        "stars_count",
        "total_merged_lifetime",
        "total_prs_lifetime_lifetime",
    )
    return leaderboards.owner_scorecard(
        _scores_with_attributes(spark, data_dir, as_of, *attributes)
    )


def repository_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes to language, license, default branch, description and archive status."""
    return versions.build_change_log(_get_repository_history(spark, data_dir))


def activity_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute commits to the repository version that was valid at commit time."""
    return versions.activity_by_version(
        _get_repository_history(spark, data_dir), stg_commits(spark, data_dir)
    )


def star_growth_leaders(
    spark: SparkSession, data_dir: str, since: date = QUARTER_START
) -> DataFrame:
    """Return the 100 repositories that gained the most stars since the given date."""
    return versions.star_growth_leaders(_get_repository_history(spark, data_dir), since)


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity by language, year and quarter, with subtotals and a grand total."""
    models = Models(read_exports(spark, data_dir), QUARTER_END)
    # This report has no committer counts, so drop them to avoid the distinct-count shuffle.
    fact_df = gold.aggregate_daily_activity(models.events).drop("unique_committers")
    return activity.activity_rollup(fact_df, models.dim_repository, models.dim_date)


def trailing_30d_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trailing 30-day commits and distinct committers for each day with a commit."""
    return activity.trailing_activity(stg_commits(spark, data_dir))


def commit_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's peak weekday and hour, and its share of weekend commits."""
    return activity.commit_rhythm(stg_commits(spark, data_dir))


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with commit counts far above the baseline, which can inflate a score."""
    return activity.activity_spikes(stg_commits(spark, data_dir))


def close_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's exact median and 90th-percentile hours to close."""
    return lifecycle.close_time_percentiles(_current_work_items(spark, data_dir))


def open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open pull requests and issues by repository and day."""
    return lifecycle.open_backlog(_current_work_items(spark, data_dir))


def newcomer_pr_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare merge ratios of newcomers and authors with prior commits to the repository."""
    pull_requests = lifecycle.current_pull_requests(
        read_raw(spark, data_dir, PULL_REQUESTS)
    )
    return lifecycle.newcomer_outcomes(pull_requests, stg_commits(spark, data_dir))


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contributor retention by monthly cohort."""
    return contributors.retention(_contributions(spark, data_dir))


def contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's top-author commit share and bus factor."""
    return contributors.commit_concentration(stg_commits(spark, data_dir))


def contributor_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contributor's longest streak of active days and longest inactive gap."""
    return contributors.longest_streaks(_contributions(spark, data_dir))


def approx_active_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, yearly and total distinct authors and repositories from stored sketches."""
    sketch_table = Table(spark, create_scratch_dir(spark, "sketches"))
    sketch_table.replace(estimates.monthly_sketches(stg_commits(spark, data_dir)))
    return estimates.active_by_period(sketch_table.read())


def approx_close_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median, 90th and 99th percentiles of hours to close."""
    work_items = lifecycle.union_work_items(
        stg_pull_requests(spark, data_dir), stg_issues(spark, data_dir)
    )
    return estimates.close_time_quantiles(work_items)


def approx_score_deciles(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_END
) -> DataFrame:
    """Compute fast scores from approximate decile boundaries; equal metrics get equal scores."""
    return estimates.approximate_scores(repo_metrics(spark, data_dir, as_of))


def approx_busiest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repositories, authors and committers that account for at least 1% of commit rows."""
    commits = read_raw(spark, data_dir, COMMITS).where("sha IS NOT NULL")
    return estimates.find_heavy_hitters(
        commits, ["repo_full_name", "author_login", "committer_login"]
    )


def _scores_with_attributes(
    spark: SparkSession, data_dir: str, as_of: date, *columns: str
) -> DataFrame:
    """Return the leaderboard with only the given attributes, to avoid checkpointing the rest."""
    required_columns = ("repo_id", *columns, *scoring.SCORED_METRICS)
    return scoring.scoring_repositories(
        repo_metrics(spark, data_dir, as_of).select(*required_columns)
    )


def _get_repository_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse's snapshot table if it exists, otherwise replay history from exports."""
    snapshots = Warehouse(spark, data_dir).tables["snap_repositories"]
    if snapshots.exists():
        return snapshots.read()
    raw_df = read_raw(spark, data_dir, REPOSITORIES)
    return replay_history(raw_df, REPOSITORIES.keys, *REPOSITORIES.recency)


def _current_work_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.union_work_items(
        lifecycle.current_pull_requests(read_raw(spark, data_dir, PULL_REQUESTS)),
        lifecycle.current_issues(read_raw(spark, data_dir, ISSUES)),
    )


def _contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.contributions(
        stg_commits(spark, data_dir), stg_pull_requests(spark, data_dir)
    )
