"""Data quality checks that return failing rows. An empty result means the check passed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from forgeboard.operators.frames import all_not_null


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with ``n_records``, ignoring keys that contain a null."""
    return _value_counts(df, keys).where("n_records > 1")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null."""
    return df.where(isnull(column))


def check_accepted_values(
    df: DataFrame, column: str, accepted_values: Iterable
) -> DataFrame:
    """Return non-null values not in ``accepted_values``, with ``n_records``."""
    return _value_counts(df.where(~col(column).isin(*accepted_values)), [column])


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, field: str
) -> DataFrame:
    """Return non-null foreign keys missing from the parent's ``field``, with ``n_records``."""
    parent_keys_df = parent.select(col(field).alias(column)).distinct()
    return _value_counts(child, [column]).join(parent_keys_df, column, "left_anti")


def check_chronology(pull_requests: DataFrame, issues: DataFrame) -> DataFrame:
    """Return silver pull requests and issues closed at or before their creation time."""

    def find_violations(df: DataFrame, id_col: str, entity_type: str) -> DataFrame:
        return df.where("closed_at <= created_at").selectExpr(
            f"{id_col} AS entity_id",
            f"'{entity_type}' AS entity_type",
            "created_at",
            "closed_at",
        )

    pr_violations_df = find_violations(pull_requests, "pr_number", "pull_request")
    return pr_violations_df.unionByName(
        find_violations(issues, "issue_number", "issue")
    )


def check_merge_rate(scores: DataFrame) -> DataFrame:
    """Return repositories with more merged than opened pull requests."""
    totals_df = scores.select(
        "repo_id", "total_prs_lifetime_lifetime", "total_merged_lifetime"
    )
    return totals_df.where("total_merged_lifetime > total_prs_lifetime_lifetime")


def check_ranking(scores: DataFrame) -> DataFrame:
    """Return repositories ranked first even though another has a higher score."""
    top_score = scores.agg(F.max("score_global")).scalar()
    top_ranked_df = scores.select("repo_id", "score_global", "repo_rank").where(
        "repo_rank = 1"
    )
    return top_ranked_df.where(col("score_global") < top_score)


def check_completeness(
    repositories: DataFrame, fact: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return the IDs in ``repositories`` that have no score, with one row per active day."""
    unscored_df = repositories.select("repo_id").join(
        scores.select("repo_id"), "repo_id", "left_anti"
    )
    return fact.select("repo_id").join(unscored_df, "repo_id")


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.where(all_not_null(columns))
        .groupBy(*columns)
        .agg(expr("count(*) AS n_records"))
    )
