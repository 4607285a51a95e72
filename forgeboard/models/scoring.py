"""Leaderboard scoring: convert recent activity into ntile buckets, a 0-100 score and a rank."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_sub, expr, lit

from forgeboard.models.gold import daily_activity
from forgeboard.operators.ranking import ntiles, with_rank
from forgeboard.runtime.scratch import checkpoint

RECENT_DAYS = 30
CRITERIA = ("commits", "prs", "contributors", "reaction_time")
SCORED_METRICS = (
    "commits_30d",
    "prs_merged_30d",
    "unique_committers_30d",
    "avg_pr_close_hours_30d",
)

# Ranks are computed from a broadcast histogram of points; this cap limits it to a few megabytes.
_MAX_POINTS = 100_000


@dataclass(frozen=True)
class ScoringConfig:
    """Settings for scoring metrics. ``weights`` are non-negative integers, in ``CRITERIA`` order.

    By default, a repository with no recently opened and closed pull request ranks best on reaction
    time; set ``missing_reaction_worst`` to rank it worst.
    """

    buckets: int = 10
    weights: tuple[int, int, int, int] = (1, 1, 1, 1)
    missing_reaction_worst: bool = False

    def __post_init__(self):
        weights_valid = all(
            isinstance(weight, int) and weight >= 0 for weight in self.weights
        )
        if not weights_valid or len(self.weights) != len(CRITERIA):
            raise ValueError(
                f"weights are whole numbers from 0, one for each of {CRITERIA}"
            )
        if not 0 < self.max_points <= _MAX_POINTS:
            raise ValueError(
                f"(buckets - 1) * sum(weights) must lie between 1 and {_MAX_POINTS}"
            )

    @property
    def max_points(self) -> int:
        return (self.buckets - 1) * sum(self.weights)

    def points(self) -> Column:
        """Return the weighted sum of the zero-based bucket numbers."""
        terms = [
            f"{weight} * (rank_{name} - 1)"
            for name, weight in zip(CRITERIA, self.weights)
        ]
        return expr(" + ".join(terms))

    def measures(self) -> dict[str, Column]:
        """Return the sort expression for each bucket column. Higher values are always better."""
        fill_value = "-Infinity" if self.missing_reaction_worst else "Infinity"
        # Round so that floating-point summation order doesn't break ties between equal means.
        speed = (
            f"coalesce(0 - round(avg_pr_close_hours_30d, 6), double('{fill_value}'))"
        )
        return {
            "rank_commits": expr("commits_30d"),
            "rank_prs": expr("prs_merged_30d"),
            "rank_contributors": expr("unique_committers_30d"),
            "rank_reaction_time": expr(speed),
        }


DEFAULT_SCORING_CONFIG = ScoringConfig()


def recent_activity(
    fact: DataFrame,
    as_of: date | Column,
    days: int = RECENT_DAYS,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each repository's activity since ``days`` before ``as_of``, plus lifetime totals.

    The lookback window has no upper bound, so future-dated activity is included. Committers are
    counted once per day, and time to close is the unweighted mean of the daily means.
    """
    measures = [
        "sum(if(recent, commits_count, 0)) AS commits_30d",
        "sum(if(recent, prs_merged, 0)) AS prs_merged_30d",
        "sum(if(recent, unique_committers, 0)) AS unique_committers_30d",
        "avg(if(recent, avg_pr_close_hours, NULL)) AS avg_pr_close_hours_30d",
        "sum(prs_opened) AS total_prs_lifetime_lifetime",
        "sum(prs_merged) AS total_merged_lifetime",
        "sum(issues_opened) AS total_issues_lifetime",
        "sum(issues_closed) AS total_issues_closed_lifetime",
    ]
    return (
        fact.withColumn("recent", col("activity_date") >= date_sub(lit(as_of), days))
        .groupBy(*groups, "repo_id")
        .agg(*map(expr, measures))
    )


def collapse_old_events(
    events: DataFrame, as_of: date, days: int = RECENT_DAYS
) -> DataFrame:
    """Clamp older events to the day before the lookback window and set their committers to null.

    These events only feed lifetime totals, so ``recent_activity`` is unchanged from ``as_of``
    onwards, while years of history can be aggregated to one row per repository before the shuffle.
    """
    cutoff = f"DATE '{(as_of - timedelta(days + 1)).isoformat()}'"
    return events.withColumns(
        {
            "activity_date": expr(f"greatest(activity_date, {cutoff})"),
            "committer_login": expr(
                f"if(activity_date > {cutoff}, committer_login, NULL)"
            ),
        }
    )


def recent_activity_from_events(
    events: DataFrame, as_of: date, days: int = RECENT_DAYS
) -> DataFrame:
    """Compute ``recent_activity`` from events, without building or storing the full fact table."""
    return recent_activity(
        daily_activity(collapse_old_events(events, as_of, days)), as_of, days
    )


def repo_metrics(
    repositories: DataFrame, activity: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Inner join repositories to their activity and add merge and resolution ratios."""

    def safe_divide(numerator: str, denominator: str) -> Column:
        return expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")

    ratios = {
        "pr_merge_ratio": safe_divide(
            "total_merged_lifetime", "total_prs_lifetime_lifetime"
        ),
        "issue_resolution_ratio": safe_divide(
            "total_issues_closed_lifetime", "total_issues_lifetime"
        ),
    }
    return repositories.join(activity, [*groups, "repo_id"]).withColumns(ratios)


def score_and_rank(
    metrics: DataFrame,
    config: ScoringConfig = DEFAULT_SCORING_CONFIG,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Compute four buckets, four sub-scores, ``score_global`` and ``repo_rank`` per repository.

    Ranking uses integer points rather than the floating-point score, so equal scores always tie.
    ``metrics`` is scanned twice, once to choose range bounds, so it should be cheap to read.
    """
    buckets = ntiles(metrics, "repo_id", config.measures(), config.buckets, groups)
    # A downstream join would push this filter into one consumer of the buckets, preventing reuse.
    with_points = buckets.where("repo_id IS NOT NULL").withColumn(
        "points", config.points()
    )
    return with_rank(with_points, "points", "repo_rank", groups).selectExpr(
        *buckets.columns,
        *[
            f"(rank_{name} - 1) * 100D / {config.buckets - 1} AS score_{name}"
            for name in CRITERIA
        ],
        f"points * 100D / {config.max_points} AS score_global",
        "repo_rank",
    )


def scoring_repositories(
    metrics: DataFrame, config: ScoringConfig = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Join ``repo_metrics`` with the output of ``score_and_rank``."""
    metrics = checkpoint(metrics)
    # Every row has a match, but a left join lets Spark eliminate the join when it isn't needed.
    return metrics.join(score_and_rank(metrics, config), "repo_id", "left")
