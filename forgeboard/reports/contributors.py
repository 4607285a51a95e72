"""Reports on contributor retention, commit concentration and activity streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, expr

from forgeboard.functions.calendar import month_start
from forgeboard.schemas import UNKNOWN


def retention(contributions: DataFrame) -> DataFrame:
    """Compute monthly retention for contributor cohorts, defined by month of first contribution."""
    active_months = (
        contributions.where("contributed_at IS NOT NULL")
        .select("contributor_id", month_start("contributed_at").alias("month"))
        .distinct()
    )
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_contributors").over(Window.partitionBy("cohort_month"))
    first_month = F.min("month").over(Window.partitionBy("contributor_id"))
    months_since = expr("bigint(months_between(month, cohort_month)) AS months_since")
    return (
        active_months.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since)
        .agg(expr("count(*) AS active_contributors"))
        .withColumn("cohort_size", cohort_size)
        .selectExpr("*", "active_contributors / cohort_size AS retention")
    )


def commit_concentration(commits: DataFrame) -> DataFrame:
    """Return each repository's top author and bus factor (fewest authors with half its commits).

    Authors with the same commit count are grouped into a tier. A repository with n commits has
    fewer than sqrt(2n) tiers, regardless of the number of authors.
    """
    tiers = (
        commits.where(f"repo_id IS NOT NULL AND author_login <> '{UNKNOWN}'")
        .groupBy("repo_id", "author_login")
        .agg(count_distinct("commit_sha").alias("each"))
        .groupBy("repo_id", "each")
        .agg(expr("count(*) AS members"), expr("min(author_login) AS first_member"))
    )
    repo_window = Window.partitionBy("repo_id")
    tier_commits = expr("each * members")
    total_commits = F.sum(tier_commits).over(repo_window)
    preceding_commits = (
        F.sum(tier_commits).over(repo_window.orderBy(desc("each"))) - tier_commits
    )
    # Authors needed from this tier (rounded up), on top of higher tiers, to reach half the commits.
    members_needed = "(commits - 2 * above + 2 * each - 1) div (2 * each)"
    return (
        tiers.withColumns({"commits": total_commits, "above": preceding_commits})
        .groupBy("repo_id", "commits")
        .agg(
            expr("sum(members) AS authors"),
            expr("max_by(first_member, each) AS top_author"),
            expr("max(each) / commits AS top_share"),
            expr(f"sum(least(members, greatest({members_needed}, 0))) AS bus_factor"),
        )
    )


def longest_streaks(contributions: DataFrame) -> DataFrame:
    """Return each contributor's longest daily activity streak and longest gap between streaks."""
    active_days = (
        contributions.where("contributed_at IS NOT NULL")
        .selectExpr("contributor_id", "date(contributed_at) AS day")
        .distinct()
    )
    window_spec = "PARTITION BY contributor_id ORDER BY day"
    # Gaps and islands: day minus row number is constant within a streak, so it is the streak ID.
    streaks = (
        active_days.selectExpr(
            "*",
            f"unix_date(day) - row_number() OVER ({window_spec}) AS run",
            f"datediff(day, lag(day) OVER ({window_spec})) - 1L AS idle",
        )
        .groupBy("contributor_id", "run")
        .agg(
            expr("count(*) AS length"),
            expr("min(day) AS start"),
            expr("max(idle) AS pause"),
        )
    )
    return streaks.groupBy("contributor_id").agg(
        expr("sum(length) AS active_days"),
        expr("count(*) AS streaks"),
        expr("max(length) AS longest_streak"),
        expr("min(struct(-length, start)).start AS streak_start"),
        expr("nullif(max(pause), 0) AS longest_pause"),
    )
