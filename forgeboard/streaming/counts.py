"""Streaming jobs that maintain counts incrementally, writing only the rows each batch changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc

from forgeboard.models import gold
from forgeboard.operators.frames import all_not_null, union_all
from forgeboard.storage.table import Table
from forgeboard.streaming.job import StreamJob, deduplicate_with_counts

_PERIOD_KEYS = ["repo_id", "period_start"]
_PERIODS_SCHEMA = """repo_id string, period_start date, period_end date, commits bigint,
                     committers bigint"""
_VALUE_KEYS = ["value", "repo_id", "is_sha", "month"]
_COUNTED_SCHEMA = """repo_id string, is_sha boolean, value string, month date,
                     period_starts array<date>"""


def daily_activity(
    raw_commits: DataFrame,
    raw_pull_requests: DataFrame,
    raw_issues: DataFrame,
    folder: str,
) -> StreamJob:
    """Maintain the daily fact table. Late rows update their activity date, however old it is.

    Streaming aggregations don't support distinct counts, so each committer's first commit of a day
    is emitted as a separate event.
    """
    events_df = gold.activity_events_from_bronze(
        raw_commits, raw_pull_requests, raw_issues
    )
    logins_df = events_df.where("commits IS NOT NULL").select(
        *gold.FACT_KEY, "committer_login"
    )
    commits_df = deduplicate_with_counts(
        logins_df, value="committer_login", count="commits"
    )
    daily_df = gold.aggregate_daily_activity(
        union_all([commits_df, events_df.where("commits IS NULL")])
    )
    path = f"{folder}/fact_repo_activity"
    table_options = {
        "keys": gold.FACT_KEY,
        "match_nulls": True,
        "month_of": "activity_date",
    }
    fact_table = Table(
        daily_df.sparkSession, path, schema=daily_df.schema, **table_options
    )
    return StreamJob(daily_df, fact_table.upsert, fact_table, folder, stateful=True)


def sliding_commits(raw_commits: DataFrame, folder: str, weeks: int = 4) -> StreamJob:
    """Count distinct commits and committers per repository in sliding periods starting each Monday.

    A sliding ``window`` would duplicate every commit into each of its periods and keep every copy in
    state. Instead, each SHA or login is stored once per month with the periods it was counted in.
    Both tables are bucketed, so a batch shuffles only the matching rows, however old they are.
    """
    spark = raw_commits.sparkSession
    counted_table = Table(
        spark, f"{folder}/counted", _VALUE_KEYS, schema=_COUNTED_SCHEMA
    )
    periods_table = Table(
        spark, f"{folder}/sliding_commits", _PERIOD_KEYS, schema=_PERIODS_SCHEMA
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        counted_table.append(
            _find_uncounted_periods(batch_df, counted_table, weeks), label, grouped=True
        )
        increments_df = counted_table.read_load(label).selectExpr(
            "repo_id",
            "explode(period_starts) AS period_start",
            "bigint(is_sha) AS commits",
            "bigint(NOT is_sha) AS committers",
        )
        existing_df = periods_table.read_matching(increments_df)
        agg_exprs = [
            expr(f"period_start + {7 * weeks} AS period_end"),
            expr("sum(commits) AS commits"),
            expr("sum(committers) AS committers"),
        ]
        updated_df = (
            union_all([increments_df, existing_df])
            .groupBy(*_PERIOD_KEYS)
            .agg(*agg_exprs)
        )
        periods_table.upsert(updated_df, label, grouped=True)

    values_df = (
        raw_commits.where(all_not_null(["sha", "repo_full_name", "committer_date"]))
        .selectExpr(
            "repo_full_name AS repo_id",
            "date(committer_date) - weekday(committer_date) AS monday",
            "stack(2, true, sha, false, committer_login) AS (is_sha, value)",
        )
        .where("value IS NOT NULL")
    )
    return StreamJob(values_df, write_batch, periods_table, folder)


def _find_uncounted_periods(
    values_df: DataFrame, counted_table: Table, weeks: int
) -> DataFrame:
    """Return the periods that each value falls in but hasn't been counted in, grouped by month.

    A month has at most five Mondays. They are aggregated as a bitmask, because an array aggregation
    would sort and spill its entire input.
    """
    period_starts_sql = ", ".join(
        f"monday - {7 * week_offset}" for week_offset in range(weeks)
    )
    candidates_df = values_df.selectExpr(
        "*", f"explode(array({period_starts_sql})) AS start"
    )
    candidates_df = candidates_df.withColumn("month", trunc("start", "month"))
    counted_df = counted_table.read_matching(candidates_df).selectExpr(
        *_VALUE_KEYS, "explode(period_starts) AS known"
    )

    def build_bitmask_sql(monday_col: str) -> str:
        return f"coalesce(bit_or(shiftleft(1, int((day({monday_col}) - 1) div 7))), 0)"

    first_monday = "month + pmod(-weekday(month), 7)"
    monday_exprs = [
        f"if(getbit(new, {n}) = 1, {first_monday} + {7 * n}, NULL)" for n in range(5)
    ]
    return (
        union_all([candidates_df, counted_df])
        .groupBy(*_VALUE_KEYS)
        .agg(
            expr(f"{build_bitmask_sql('start')} & ~{build_bitmask_sql('known')} AS new")
        )
        .where("new <> 0")
        .selectExpr(
            *_VALUE_KEYS,
            f"array_compact(array({', '.join(monday_exprs)})) AS period_starts",
        )
    )
