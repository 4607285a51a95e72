"""Detect anomalous values that pass type validation but distort the models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forgeboard.operators.frames import union_all
from forgeboard.operators.joins import join_spread
from forgeboard.sources.exports import Exports


def find_clock_anomalies(raw_commits: DataFrame) -> DataFrame:
    """Return commits with invalid timestamps, labeled with the first matching ``problem``.

    Timestamps after the export date do the most damage: they keep counting as recent, and a future
    author date advances the silver watermark, causing subsequent commits to be skipped.
    """
    problem_expr = """CASE
        WHEN date(greatest(author_date, committer_date)) > export_date THEN 'after_export'
        WHEN year(least(author_date, committer_date)) <= 1970 THEN 'unset_clock'
        WHEN committer_date < author_date THEN 'applied_before_written' END AS problem"""
    id_cols = ["sha AS commit_sha", "repo_full_name AS repo_id", "export_date"]
    return (
        raw_commits.where("sha IS NOT NULL")
        .selectExpr(*id_cols, "author_date", "committer_date", problem_expr)
        .where("problem IS NOT NULL")
    )


def find_name_variants(exports: Exports) -> DataFrame:
    """Find repository names and logins that match a more frequent one once trimmed and lowercased.

    The models compare strings exactly, so a variant's activity is not credited to the real name.
    """

    def unpivot_names(df: DataFrame, repo_col: str, *login_cols: str) -> DataFrame:
        pairs = [
            f"'repository', {repo_col}",
            *[f"'login', {column}" for column in login_cols],
        ]
        return df.selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (kind, spelling)"
        )

    name_dfs = [
        unpivot_names(exports.repositories, "full_name"),
        unpivot_names(
            exports.commits, "repo_full_name", "author_login", "committer_login"
        ),
        unpivot_names(exports.pull_requests, "repo_full_name", "user_login"),
        unpivot_names(exports.issues, "repo_full_name"),
    ]
    spelling_counts_df = (
        union_all(name_dfs)
        .where("spelling IS NOT NULL")
        .groupBy("kind", "spelling")
        .agg(expr("count(*) AS mentions"), expr("lower(trim(spelling)) AS name"))
    )
    canonical_df = spelling_counts_df.groupBy("kind", "name").agg(
        expr("min(struct(-mentions, spelling)).spelling AS usual_spelling"),
        expr("max(mentions) AS usual_mentions"),
    )
    variants_df = join_spread(
        spelling_counts_df, canonical_df, ["kind", "name"], match_nulls=True
    )
    return variants_df.where("spelling <> usual_spelling").drop("name")
