"""Audits for rows and updates dropped during loading and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lag, lead, struct

from forgeboard.functions.calendar import date_array
from forgeboard.operators.frames import union_all
from forgeboard.operators.newest import greatest_per_key, get_latest_records
from forgeboard.quality.suite import TableReader
from forgeboard.schemas import ISSUES, PULL_REQUESTS, REPOSITORIES, Source
from forgeboard.sources.exports import export_dates

# Bronze table -> (silver model, fact measure, ID column, event time column).
_LINEAGE = {
    "raw_commits": ("stg_commits", "commits_count", "sha", "committer_date"),
    "raw_pull_requests": ("stg_pull_requests", "prs_opened", "pr_number", "created_at"),
    "raw_issues": ("stg_issues", "issues_opened", "issue_number", "created_at"),
}
_RECONCILIATION_METRICS = (
    "bronze_rows",
    "no_key",
    "not_issue",
    "silver_rows",
    "undated",
    "no_repo",
    "fact_total",
)


def reconcile_layers(read_table: TableReader) -> DataFrame:
    """Reconcile activity counts across layers, attributing dropped rows to their first drop reason.

    Dropped rows are counted in bronze and retained rows in the models themselves, so these hold
    only if the layers are consistent: ``bronze_rows = no_key + not_issue + silver_rows`` and
    ``silver_rows = undated + no_repo + fact_total``.
    """
    count_dfs, measure_exprs = [], []
    for table, (model, measure, id_col, time_col) in _LINEAGE.items():
        drop_rules = {
            "no_key": f"{id_col} IS NULL",
            "not_issue": (
                "is_pull_request IS NOT FALSE" if table == ISSUES.name else "false"
            ),
            "undated": f"{time_col} IS NULL",
            "no_repo": "repo_full_name IS NULL",
        }
        when_clauses = " ".join(
            f"WHEN {cond} THEN '{name}'" for name, cond in drop_rules.items()
        )
        count_exprs = [f"count_if(reason = '{name}') AS {name}" for name in drop_rules]
        label_expr = f"'{table}' AS table_name"
        bronze_df = read_table(table).selectExpr(f"CASE {when_clauses} END AS reason")
        count_dfs.append(
            bronze_df.selectExpr(label_expr, "count(*) AS bronze_rows", *count_exprs)
        )
        count_dfs.append(
            read_table(model).selectExpr(label_expr, "count(*) AS silver_rows")
        )
        measure_exprs.append(f"sum({measure}) AS {table}")
    totals_df = read_table("fact_repo_activity").selectExpr(*measure_exprs)
    count_dfs.append(totals_df.unpivot([], list(_LINEAGE), "table_name", "fact_total"))
    agg_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in _RECONCILIATION_METRICS
    ]
    return union_all(count_dfs).groupBy("table_name").agg(*agg_exprs)


def find_missed_closures(
    raw_pull_requests: DataFrame, raw_issues: DataFrame
) -> DataFrame:
    """Return pull requests and issues that were open in their first export and are now closed.

    An append-new load keeps only the first export of each key, so it misses these closures.
    """

    def find_later_closures(
        raw_df: DataFrame, source: Source, entity_type: str
    ) -> DataFrame:
        latest_df = get_latest_records(
            raw_df,
            source,
            first_export="min(export_date)",
            first_closed="min(export_date) FILTER (WHERE closed_at IS NOT NULL)",
        )
        return latest_df.where(
            "closed_at IS NOT NULL AND first_closed > first_export"
        ).selectExpr(
            f"'{entity_type}' AS entity_type",
            "repo_full_name AS repo_id",
            f"{source.keys[-1]} AS entity_id",
            "first_export",
            "export_date AS newest_export",
            "closed_at",
        )

    issues_df = find_later_closures(
        raw_issues.where("NOT is_pull_request"), ISSUES, "issue"
    )
    return find_later_closures(
        raw_pull_requests, PULL_REQUESTS, "pull_request"
    ).unionByName(issues_df)


def export_differences(raw_repositories: DataFrame) -> DataFrame:
    """Per export, the repositories added, removed, updated, unchanged or silently changed.

    A silent change alters a column without moving ``updated_at`` on, so a snapshot misses it.
    """
    dates = date_array(export_dates(raw_repositories))
    repo_window = Window.partitionBy("full_name").orderBy("run")
    latest_df = greatest_per_key(
        raw_repositories, ["full_name", "export_date"], ["updated_at"]
    )
    versions_df = latest_df.select(
        "full_name",
        array_position(dates, col("export_date")).alias("run"),
        struct(*REPOSITORIES.columns).alias("now"),
    )
    change_expr = """CASE WHEN last_run IS DISTINCT FROM run - 1 THEN 'added'
                     WHEN now.updated_at > before.updated_at THEN 'updated'
                     WHEN now <=> before THEN 'unchanged' ELSE 'silently_changed' END"""
    removal_expr = "if(next_run IS DISTINCT FROM run + 1, 'removed', NULL)"
    changes_df = versions_df.withColumns(
        {
            "before": lag("now").over(repo_window),
            "last_run": lag("run").over(repo_window),
            "next_run": lead("run").over(repo_window),
        }
    ).selectExpr(
        f"stack(2, run, {change_expr}, run + 1, {removal_expr}) AS (run, change)"
    )

    runs_df = raw_repositories.sparkSession.tvf.posexplode(dates)
    change_types = ("added", "removed", "updated", "unchanged", "silently_changed")
    return (
        union_all(
            [changes_df, runs_df.selectExpr("pos + 1L AS run", "col AS export_date")]
        )
        .groupBy("run")
        .agg(
            F.max("export_date").alias("export_date"),
            *[expr(f"count_if(change = '{name}') AS {name}") for name in change_types],
        )
        .where("export_date IS NOT NULL")
        .drop("run")
    )
