"""Sessionize each author's commits using an inactivity gap.

Spark's ``session_window`` can't update a session once it is emitted, and merges all of an author's
rows in one task. This job handles a late commit by updating only the stored sessions around it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, pmod

from forgeboard.functions.calendar import epoch_micros, timedelta_to_micros
from forgeboard.operators.frames import all_not_null, union_all
from forgeboard.operators.joins import broadcast_if_small, join_spread
from forgeboard.operators.timelines import with_islands
from forgeboard.runtime.scratch import checkpoint
from forgeboard.schemas import UNKNOWN
from forgeboard.storage.table import Table
from forgeboard.streaming.job import StreamJob

_AUTHOR = ["author_login"]
_AUTHOR_DAY = [*_AUTHOR, "day"]
_SESSIONS_SCHEMA = """author_login string, session_start timestamp_ntz, session_end timestamp_ntz,
                      commits bigint, repos bigint"""


def commit_sessions(
    raw_commits: DataFrame, folder: str, gap: timedelta = timedelta(hours=2)
) -> StreamJob:
    """Maintain each author's sessions; only inactivity longer than ``gap`` starts a new one."""
    spark = raw_commits.sparkSession
    commits = Table(spark, f"{folder}/commits", _AUTHOR_DAY)
    # Partition sessions by end month, since a commit can't affect those that ended more than
    # `gap` before it.
    session_keys = [*_AUTHOR, "session_end"]
    sessions_path = f"{folder}/sessions"
    sessions = Table(
        spark,
        sessions_path,
        session_keys,
        month_of="session_end",
        schema=_SESSIONS_SCHEMA,
    )
    lookback_expr = (
        f"timestampadd(MICROSECOND, -{timedelta_to_micros(gap)}, author_date)"
    )
    day_expr = "date(author_date) AS day"

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        if commits.exists() and "day" not in commits.read().columns:
            # One-time migration: backfill the day column for commits that were stored by month.
            commits.replace(commits.read().selectExpr("*", day_expr))
        commits.append(batch_df.distinct().selectExpr("*", day_expr), load_id)
        recent_df = sessions.read_months(batch_df, lookback_expr, and_later=True)
        authors_df = broadcast_if_small(
            batch_df.groupBy(*_AUTHOR).agg(expr(f"min({lookback_expr}) AS since"))
        )
        existing_df = join_spread(
            recent_df, authors_df, _AUTHOR, "semi", condition="session_end >= since"
        )
        fragments_df = checkpoint(
            _get_changed_session_fragments(existing_df, batch_df, gap)
        )
        superseded_keys_df = fragments_df.where("NOT fresh").selectExpr(
            *_AUTHOR, "piece_end AS session_end"
        )
        changed_df = fragments_df.select(
            *_AUTHOR, "session_start", "session_end"
        ).distinct()
        sessions.upsert(
            _with_session_counts(changed_df, commits),
            load_id,
            remove=superseded_keys_df,
        )

    stream_df = (
        raw_commits.where(all_not_null(["sha", "author_date"]))
        .where(f"author_login <> '{UNKNOWN}'")
        .select(*_AUTHOR, "author_date", "sha", "repo_full_name")
    )
    return StreamJob(stream_df, write_batch, sessions, folder)


def _get_changed_session_fragments(
    existing_df: DataFrame, batch_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the existing and new fragments of each changed session, with its merged bounds.

    Commits in the same time bucket of length ``gap`` always share a session, so each bucket is
    pre-aggregated into one fragment. Even a continuously active bot yields only a few per day.
    """
    commit_micros = epoch_micros("author_date")
    new_fragments_df = batch_df.groupBy(
        *_AUTHOR,
        (commit_micros - pmod(commit_micros, timedelta_to_micros(gap))).alias("slot"),
    ).agg(
        expr("min(author_date) AS piece_start"),
        expr("max(author_date) AS piece_end"),
        expr("true AS fresh"),
    )
    existing_fragments_df = existing_df.selectExpr(
        *_AUTHOR,
        "session_start AS piece_start",
        "session_end AS piece_end",
        "false AS fresh",
    )
    fragments_df = with_islands(
        union_all([new_fragments_df, existing_fragments_df]),
        _AUTHOR,
        "piece_start",
        "piece_end",
        gap,
    )
    island_window = Window.partitionBy(*_AUTHOR, "island")
    session_columns = {
        "session_start": F.min("piece_start").over(island_window),
        "session_end": F.max("piece_end").over(island_window),
        "changed": F.max("fresh").over(island_window),
    }
    return (
        fragments_df.withColumns(session_columns)
        .where("changed")
        .drop("slot", "island", "changed")
    )


def _with_session_counts(sessions_df: DataFrame, commits: Table) -> DataFrame:
    """Add distinct commit and repository counts to each session, joining on author and day.

    Only commits matching those join keys are returned from the table's buckets.
    """
    explode_days_expr = (
        "explode(sequence(date(session_start), date(session_end))) AS day"
    )
    session_days_df = sessions_df.selectExpr("*", explode_days_expr)
    session_commits_df = join_spread(
        commits.read_matching(session_days_df),
        broadcast_if_small(session_days_df),
        _AUTHOR_DAY,
        condition="author_date BETWEEN session_start AND session_end",
    )
    return session_commits_df.groupBy(*sessions_df.columns).agg(
        count_distinct("sha").alias("commits"),
        count_distinct("repo_full_name").alias("repos"),
    )
