"""Gold layer: a star schema with three dimensions and a daily activity fact table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from forgeboard.functions.calendar import date_key, hours_between, weekday
from forgeboard.models import silver
from forgeboard.operators.frames import union_all
from forgeboard.operators.newest import get_latest_records
from forgeboard.schemas import REPOSITORIES, UNKNOWN

FACT_KEY = ("repo_id", "activity_date")

# Additive event measures, summed per day. Each is null for event types it doesn't apply to.
EVENT_AMOUNTS = (
    "commits",
    "prs_opened",
    "prs_merged",
    "prs_timed",
    "pr_hours",
    "issues_opened",
    "issues_closed",
    "issues_timed",
    "issue_hours",
)


def dim_repository(raw: DataFrame, as_of: date) -> DataFrame:
    """Return one row per repository whose latest exported record isn't archived.

    Reads from bronze, because silver drops the rows that show a repository was later archived.
    """
    return silver.stg_repositories(
        get_latest_records(raw, REPOSITORIES), as_of
    ).selectExpr(
        "repo_id",
        "repo_id AS repo_name",
        "owner_login",
        "description",
        "language",
        "license_name",
        "stargazers_count AS stars_count",
        "forks_count",
        "watchers_count",
        "created_at",
        "repo_age_days",
        "default_branch",
        "has_wiki",
        "has_pages",
    )


def contributions(
    commits: DataFrame, pull_requests: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per silver commit or pull request with a known author."""
    common_cols = ["author_login AS contributor_id", "repo_id", *keep]
    commit_rows = commits.selectExpr(*common_cols, "author_date AS contributed_at")
    pr_rows = pull_requests.selectExpr(*common_cols, "created_at AS contributed_at")
    return commit_rows.unionByName(pr_rows).where(f"contributor_id <> '{UNKNOWN}'")


def dim_contributor(commits: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Return each author's first contribution time, repository count and contribution count."""
    return (
        contributions(commits, pull_requests)
        .groupBy("contributor_id")
        .agg(
            F.min("contributed_at").alias("first_contribution_at"),
            count_distinct("repo_id").alias("repos_contributed_to"),
            count("*").alias("total_activities"),
        )
    )


def dim_date(spark: SparkSession, as_of: date, years: int = 5) -> DataFrame:
    """Return one row per day for the ``years`` up to ``as_of``, including both endpoints."""
    return build_dim_date_until(
        spark.range(1, numPartitions=1).select(lit(as_of)), years
    )


def build_dim_date_until(end_date_df: DataFrame, years: int = 5) -> DataFrame:
    """Build ``dim_date`` up to the date held in a single-row, single-column DataFrame."""
    days = end_date_df.toDF("last_day").selectExpr(
        f"explode(sequence(add_months(last_day, {-12 * years}), last_day)) AS full_date"
    )
    return days.select(
        date_key("full_date").alias("date_id"),
        "full_date",
        expr("bigint(year(full_date)) AS year"),
        expr("bigint(month(full_date)) AS month"),
        expr("bigint(weekofyear(full_date)) AS week_of_year"),
        expr("bigint(day(full_date)) AS day_of_month"),
        weekday("full_date").alias("day_of_week"),
        expr("date_format(full_date, 'EEEE') AS day_name"),
        expr("date_format(full_date, 'MMMM') AS month_name"),
        weekday("full_date").isin(0, 6).alias("is_weekend"),
        expr("bigint(quarter(full_date)) AS quarter"),
    )


def activity_events(
    commits: DataFrame,
    pull_requests: DataFrame,
    issues: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Union silver rows into a narrow schema of dated events, so they can be aggregated together.

    Commits are attributed to their committer date. Merges and time to close are attributed to the
    date the pull request or issue was opened; only ``issues_closed`` uses the close date.

    The measures are additive, so events can be passed to ``preaggregate_events`` or retracted
    with ``negate_events``.
    """

    def to_events(df: DataFrame, time_col: str, *measures: str) -> DataFrame:
        dated = df.where(f"{time_col} IS NOT NULL")
        return dated.selectExpr(
            "repo_id", f"date({time_col}) AS activity_date", *keep, *measures
        )

    commit_events = to_events(
        commits, "committer_date", "committer_login", "1L AS commits"
    )
    pr_events = to_events(
        pull_requests.withColumn("hours", hours_between("created_at", "closed_at")),
        "created_at",
        "1L AS prs_opened",
        "bigint(is_merged) AS prs_merged",
        "bigint(hours IS NOT NULL) AS prs_timed",
        "hours AS pr_hours",
    )
    unpivot_expr = (
        "stack(2, created_at, true, time_to_close_hours, closed_at, false, NULL)"
    )
    issue_events = to_events(
        issues.selectExpr("*", f"{unpivot_expr} AS (happened_at, opens, hours)"),
        "happened_at",
        "bigint(opens) AS issues_opened",
        "bigint(NOT opens) AS issues_closed",
        "bigint(hours IS NOT NULL) AS issues_timed",
        "hours AS issue_hours",
    )
    return union_all([commit_events, pr_events, issue_events])


def activity_events_from_bronze(
    commits: DataFrame,
    pull_requests: DataFrame,
    issues: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build ``activity_events`` directly from bronze rows."""
    return activity_events(
        silver.stg_commits(commits, keep),
        silver.stg_pull_requests(pull_requests, keep),
        silver.stg_issues(issues, keep),
        keep,
    )


def preaggregate_events(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum event measures into one row per repository, day and committer."""
    totals = [expr(f"sum({name}) AS {name}") for name in EVENT_AMOUNTS]
    return events.groupBy(*FACT_KEY, "committer_login").agg(*totals, *extra_aggs)


def negate_events(events: DataFrame) -> DataFrame:
    """Negate every measure to produce retractions of the given events."""
    return events.withColumns({name: expr(f"-{name}") for name in EVENT_AMOUNTS})


def daily_activity(events: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``activity_events`` into daily fact rows, additionally grouped by ``groups``.

    Only commits go through the extra shuffle to deduplicate committers, without other measures.
    """
    committers = (
        events.where("commits IS NOT NULL")
        .groupBy(*groups, *FACT_KEY, "committer_login")
        .agg(expr("sum(commits) AS commits"))
        .where("commits > 0")
    )
    other_events = events.where("prs_opened IS NOT NULL OR issues_opened IS NOT NULL")
    return aggregate_daily_activity(
        union_all([committers, other_events.drop("committer_login", "commits")]), groups
    )


def aggregate_daily_activity(
    events: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Build fact rows from events where each committer appears at most once per repository and day.

    Events with a null ``repo_id`` still produce a daily row, with zero counts and null averages.
    """

    def count_sql(aggregate: str) -> str:
        return f"if(repo_id IS NULL, 0, coalesce({aggregate}, 0))"

    def mean_sql(hours_col: str, count_col: str) -> str:
        return (
            f"if(repo_id IS NULL, NULL, try_divide(sum({hours_col}), sum({count_col})))"
        )

    measures = {
        "commits_count": count_sql("sum(commits)"),
        "unique_committers": count_sql("count(committer_login)"),
        "prs_opened": count_sql("sum(prs_opened)"),
        "prs_merged": count_sql("sum(prs_merged)"),
        "avg_pr_close_hours": mean_sql("pr_hours", "prs_timed"),
        "issues_opened": count_sql("sum(issues_opened)"),
        "issues_closed": count_sql("sum(issues_closed)"),
        "avg_issue_close_hours": mean_sql("issue_hours", "issues_timed"),
    }
    return events.groupBy(*groups, *FACT_KEY).agg(
        date_key("activity_date").alias("date_id"),
        *[expr(f"{sql} AS {name}") for name, sql in measures.items()],
    )


def fact_repo_activity(
    commits: DataFrame, pull_requests: DataFrame, issues: DataFrame
) -> DataFrame:
    """Aggregate commits, committers, PRs, issues and time to close per repository and day."""
    return daily_activity(activity_events(commits, pull_requests, issues))
