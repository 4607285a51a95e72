"""Reports on the volume and timing of repository activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count_distinct,
    count_if,
    expr,
    unix_date,
    zeroifnull,
)

from forgeboard.models.scoring import RECENT_DAYS

_ROLLUP_MEASURES = {
    "commits": "commits_count",
    "prs_opened": "prs_opened",
    "prs_merged": "prs_merged",
    "issues_opened": "issues_opened",
    "issues_closed": "issues_closed",
}


def activity_rollup(
    fact: DataFrame, repositories: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Aggregate activity by language, year and quarter, with subtotals and a grand total."""
    # Broadcast the date dimension: it has only one row per day for a few years. Pre-aggregating by
    # quarter reduces the input to the repository join.
    quarterly_activity = (
        fact.join(broadcast(dim_date.select("date_id", "year", "quarter")), "date_id")
        .groupBy("repo_id", "year", "quarter")
        .agg(
            *[F.sum(measure).alias(name) for name, measure in _ROLLUP_MEASURES.items()]
        )
    )
    level = """CASE WHEN grouping(quarter) = 0 THEN 'quarter' WHEN grouping(year) = 0 THEN 'year'
                    WHEN grouping(language) = 0 THEN 'language' ELSE 'total' END AS level"""
    return (
        quarterly_activity.join(repositories.select("repo_id", "language"), "repo_id")
        .rollup("language", "year", "quarter")
        .agg(
            expr(level),
            *[F.sum(name).alias(name) for name in _ROLLUP_MEASURES],
            count_distinct("repo_id").alias("active_repos"),
        )
        .select(
            "level", "language", "year", "quarter", *_ROLLUP_MEASURES, "active_repos"
        )
    )


def trailing_activity(commits: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Count distinct commits and committers over each commit date and the preceding ``days``.

    Uses a running sum of deltas instead of exploding rows into every window that contains them.
    Each occurrence of a value adds one, which is subtracted when the value next occurs or leaves
    the window, whichever comes first.
    """
    occurrences = (
        applied_commits(commits)
        .selectExpr(
            "repo_id",
            "activity_date",
            "stack(2, true, commit_sha, false, committer_login) AS (is_sha, value)",
        )
        .where("value IS NOT NULL")
        .groupBy("repo_id", "is_sha", "value")
        .agg(expr("sort_array(collect_set(activity_date)) AS seen"))
        .selectExpr(
            "repo_id",
            "is_sha",
            "inline(arrays_zip(seen, slice(seen, 2, size(seen)))) AS (activity_date, next_seen)",
        )
    )
    daily_deltas = (
        occurrences.selectExpr(
            "*", f"least(next_seen, activity_date + {days + 1}) AS expiry"
        )
        .selectExpr(
            "repo_id",
            "is_sha",
            "stack(2, activity_date, 1, expiry, -1) AS (activity_date, step)",
        )
        .groupBy("repo_id", "activity_date")
        .agg(
            expr("sum(if(is_sha, step, 0)) AS commit_change"),
            expr("sum(if(is_sha, 0, step)) AS committer_change"),
            expr("count_if(step = 1 AND NOT is_sha) AS committers_today"),
            expr("bool_or(step = 1) AS active"),
        )
    )
    cumulative_window = Window.partitionBy("repo_id").orderBy("day_number")
    trailing_window = cumulative_window.rangeBetween(-days, 0)
    totals = {
        "commits": F.sum("commit_change").over(cumulative_window),
        "committers": F.sum("committer_change").over(cumulative_window),
        "committer_days": F.sum("committers_today").over(trailing_window),
        "active_days": count_if("active").over(trailing_window),
    }
    return (
        daily_deltas.withColumn("day_number", unix_date("activity_date"))
        .withColumns(totals)
        .where("active")
        .select("repo_id", "activity_date", *totals)
    )


def commit_rhythm(commits: DataFrame) -> DataFrame:
    """Return each repository's weekend commit share and peak weekday and hour (earliest on ties)."""
    hourly_counts = (
        commits.where("repo_id IS NOT NULL AND author_date IS NOT NULL")
        .groupBy("repo_id", "day_of_week", "hour_of_day")
        .agg(count_distinct("commit_sha", "author_date").alias("made"))
    )
    return (
        hourly_counts.groupBy("repo_id")
        .agg(
            expr("sum(made) AS commits"),
            expr(
                "sum(if(day_of_week IN (0, 6), made, 0)) / sum(made) AS weekend_share"
            ),
            expr("count(*) AS slots_used"),
            expr("min(struct(-made AS fewest, day_of_week, hour_of_day)) AS peak"),
        )
        .selectExpr(
            "* EXCEPT (peak)",
            "peak.day_of_week AS peak_day",
            "peak.hour_of_day AS peak_hour",
            "-peak.fewest AS peak_commits",
        )
    )


def activity_spikes(
    commits: DataFrame,
    baseline_days: int = 30,
    num_stddevs: int = 3,
    min_commits: int = 10,
) -> DataFrame:
    """Find daily commit counts over ``num_stddevs`` standard deviations above the trailing mean.

    Days without commits count as zero. The comparison is scaled by ``baseline_days`` and squared
    to keep it in exact integers, so rounding can't affect a day that is exactly on the threshold.
    """
    daily_counts = (
        applied_commits(commits)
        .groupBy("repo_id", "activity_date")
        .agg(count_distinct("commit_sha").alias("commits"))
    )
    baseline = (
        Window.partitionBy("repo_id")
        .orderBy("day_number")
        .rangeBetween(-baseline_days, -1)
    )
    return (
        daily_counts.selectExpr(
            "*",
            "unix_date(activity_date) AS day_number",
            "CAST(commits AS decimal(13)) AS n",
        )
        .withColumns(
            {
                "total": zeroifnull(F.sum("n").over(baseline)),
                "squares": zeroifnull(expr("sum(n * n)").over(baseline)),
            }
        )
        .where(f"commits >= {min_commits}")
        .selectExpr(
            "*",
            f"{baseline_days} * n - total AS excess",
            f"{baseline_days} * squares - total * total AS spread",
        )
        .where(f"excess > 0 AND excess * excess > {num_stddevs**2} * spread")
        .selectExpr(
            *daily_counts.columns,
            f"double(total) / {baseline_days} AS baseline_mean",
            f"sqrt(spread) / {baseline_days} AS baseline_stddev",
        )
    )


def applied_commits(commits: DataFrame) -> DataFrame:
    """Return silver commits with a non-null repository and committer date (``activity_date``)."""
    return commits.where(
        "repo_id IS NOT NULL AND committer_date IS NOT NULL"
    ).selectExpr(
        "repo_id",
        "date(committer_date) AS activity_date",
        "commit_sha",
        "committer_login",
    )
