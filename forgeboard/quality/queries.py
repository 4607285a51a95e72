"""Data quality checks and audits exposed as named queries over a directory of raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgeboard.models import silver
from forgeboard.models.lineage import Models
from forgeboard.operators.frames import union_all
from forgeboard.periods import QUARTER_END
from forgeboard.quality import anomalies, audits, checks
from forgeboard.quality.profile import profile_table
from forgeboard.quality.suite import run_suite
from forgeboard.schemas import (
    COMMITS,
    ISSUES,
    PULL_REQUESTS,
    REPOSITORIES,
    SOURCES,
    Source,
)
from forgeboard.sources.exports import read_exports, read_raw


def run_data_tests(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_END
) -> DataFrame:
    """Run all declared data tests on bronze, silver and gold, and count failures per test."""
    models = Models(read_exports(spark, data_dir), as_of)
    models.store("dim_repository", "scoring_repositories")
    return run_suite(spark, models.read)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate natural keys in each bronze table."""
    return union_all(
        checks.check_unique(read_raw(spark, data_dir, source), source.keys).selectExpr(
            f"'{source.name}' AS table_name",
            f"concat_ws('#', {', '.join(source.keys)}) AS key_value",
            "n_records",
        )
        for source in SOURCES
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows with a null identifier, including the columns needed to locate them."""

    def find_null_ids(source: Source) -> DataFrame:
        id_col = source.keys[-1]
        return checks.check_not_null(
            read_raw(spark, data_dir, source), id_col
        ).selectExpr(
            f"'{source.name}' AS table_name",
            f"'{id_col}' AS column_name",
            (
                "string(NULL) AS repo_full_name"
                if source is REPOSITORIES
                else "repo_full_name"
            ),
            (
                "author_date AS event_time"
                if source is COMMITS
                else "created_at AS event_time"
            ),
            "export_date",
        )

    return union_all(map(find_null_ids, SOURCES))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commit weekdays outside 0 to 6 and issue states other than open or closed."""
    commits_df = silver.stg_commits(read_raw(spark, data_dir, COMMITS))
    targets = [
        ("stg_commits", commits_df, "day_of_week", range(7)),
        (ISSUES.name, read_raw(spark, data_dir, ISSUES), "state", ("open", "closed")),
    ]
    return union_all(
        checks.check_accepted_values(df, column, accepted_values).selectExpr(
            f"'{table}.{column}' AS target",
            f"string({column}) AS bad_value",
            "n_records",
        )
        for table, df, column, accepted_values in targets
    )


def check_relationships(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_END
) -> DataFrame:
    """Return foreign keys in the gold tables that have no match in the referenced dimension."""
    models = Models(read_exports(spark, data_dir), as_of)
    models.store("dim_repository", "fact_repo_activity")
    relationships = [
        ("scoring_repositories", "repo_id", "dim_repository"),
        ("fact_repo_activity", "repo_id", "dim_repository"),
        ("fact_repo_activity", "date_id", "dim_date"),
    ]
    return union_all(
        checks.check_relationships(
            models.read(child), key, models.read(parent), key
        ).selectExpr(
            f"'{child}.{key}' AS child", f"string({key}) AS missing_key", "n_records"
        )
        for child, key, parent in relationships
    )


def check_chronology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pull requests and issues closed at or before their creation time."""
    return checks.check_chronology(
        silver.stg_pull_requests(read_raw(spark, data_dir, PULL_REQUESTS)),
        silver.stg_issues(read_raw(spark, data_dir, ISSUES)),
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze activity rows as dropped, unusable, or counted in the fact table."""
    return audits.reconcile_layers(
        Models(read_exports(spark, data_dir), QUARTER_END).read
    )


def audit_lost_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pull requests and issues whose closure is missed by an append-new load."""
    return audits.find_missed_closures(
        read_raw(spark, data_dir, PULL_REQUESTS), read_raw(spark, data_dir, ISSUES)
    )


def export_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each repository export with the previous one, including silent changes."""
    return audits.export_differences(read_raw(spark, data_dir, REPOSITORIES))


def profile_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, range and most frequent value of every column in each export."""
    return union_all(
        profile_table(read_raw(spark, data_dir, source), source) for source in SOURCES
    )


def audit_clock_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commits dated after export, dated by an unset clock, or committed before authored."""
    return anomalies.find_clock_anomalies(read_raw(spark, data_dir, COMMITS))


def audit_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return variants of repository names and logins, each with its canonical spelling."""
    return anomalies.find_name_variants(read_exports(spark, data_dir))
