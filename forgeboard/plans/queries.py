"""Batch jobs as named queries. Each runs in a new scratch directory and reads back its tables."""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from forgeboard.models import silver
from forgeboard.models.scoring import SCORED_METRICS
from forgeboard.operators.frames import all_not_null, create_local_df, union_all
from forgeboard.operators.newest import compact, get_latest_records
from forgeboard.periods import LAST_DELIVERY_DATE, QUARTER_END
from forgeboard.plans import recurring
from forgeboard.plans.backfill import backfill_commits
from forgeboard.plans.build import build, snapshot
from forgeboard.plans.loader import LoadRule, Strategy, ingest, load_bronze
from forgeboard.plans.refresh import ContributorRefresh, FactRefresh
from forgeboard.plans.warehouse import LAYERS, Warehouse
from forgeboard.runtime.scratch import create_scratch_dir
from forgeboard.runtime.session import run_concurrently
from forgeboard.schemas import (
    COMMITS,
    ISSUES,
    PULL_REQUESTS,
    REPOSITORIES,
    SOURCES,
    Source,
)
from forgeboard.sources.archive import unpack_deliveries, read_archive, restore_archive
from forgeboard.sources.exports import (
    list_export_batches,
    export_dates,
    read_exports,
    read_raw,
)
from forgeboard.storage import loading
from forgeboard.storage.table import Table

_REPOSITORY_COLUMNS = ("repo_id", "repo_full_name", "full_name")


def load_bronze_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze from all landed files after each delivery and report modes and counts."""
    report = _load_each_delivery(
        _create_scratch_warehouse(spark), data_dir, full_refresh=True
    )
    return report.drop("rows_loaded")


def load_bronze_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery on top of the raw tables: overwrite repositories, append new activity."""
    warehouse = _create_scratch_warehouse(spark)
    exports = read_exports(spark, data_dir)
    seed_tasks = [
        partial(warehouse.bronze(source).replace, exports.of(source))
        for source in SOURCES
    ]
    run_concurrently(spark, seed_tasks)
    return _load_each_delivery(warehouse, data_dir, full_refresh=False)


def load_bronze_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each delivery into bronze, keeping the latest record per key, and return all rows."""
    warehouse = _create_scratch_warehouse(spark)
    exports = read_exports(spark, data_dir)

    def seed_bronze(source: Source) -> None:
        raw = exports.of(source)
        warehouse.keyless(source).replace(raw.where(f"NOT {all_not_null(source.keys)}"))
        warehouse.bronze(source).replace(get_latest_records(raw, source), grouped=True)

    def read_with_common_schema(source: Source) -> DataFrame:
        def resolve_column(*candidates: str) -> str:
            return next((name for name in candidates if name in source.columns), "NULL")

        return warehouse.read_bronze(source).selectExpr(
            f"'{source.name}' AS table_name",
            f"{resolve_column(*_REPOSITORY_COLUMNS)} AS repo_id",
            f"string({source.keys[-1]}) AS entity_id",
            f"string({resolve_column('owner_login', 'author_login', 'user_login')}) AS login",
            f"{source.changed_at} AS changed_at",
            f"CAST({resolve_column('closed_at')} AS timestamp_ntz) AS closed_at",
            "export_date",
        )

    run_concurrently(spark, [partial(seed_bronze, source) for source in SOURCES])
    landing = create_scratch_dir(spark, "landing")
    rules = [LoadRule(s, Strategy.NEWEST) for s in SOURCES]
    for _ in unpack_deliveries(read_archive(spark, data_dir), landing):
        load_bronze(warehouse, landing, rules=rules)
    return union_all(map(read_with_common_schema, SOURCES))


def load_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the bronze repository table with all valid records from the CSV exports."""
    raw = read_raw(spark, data_dir, REPOSITORIES)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.bronze(REPOSITORIES).replace(raw.drop("export_date"))
    landing = restore_archive(read_archive(spark, data_dir))
    stored = ingest(warehouse, landing, LoadRule(REPOSITORIES, Strategy.REPLACE)).stored
    visibility = (
        "visibility" if "visibility" in stored.columns else "string(NULL) AS visibility"
    )
    return stored.selectExpr(*REPOSITORIES.columns, visibility)


def load_append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load commits one export at a time, appending only those with a new SHA."""
    raw = read_raw(spark, data_dir, COMMITS)
    table = _create_scratch_warehouse(spark).bronze(COMMITS)
    for label, predicate in list_export_batches(raw):
        loading.load_append_new(table, raw.where(predicate), label)
    return table.read()


def load_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pull requests one export at a time, replacing all stored rows of each incoming key."""
    raw = read_raw(spark, data_dir, PULL_REQUESTS)
    table = _create_scratch_warehouse(spark).bronze(PULL_REQUESTS)
    for label, predicate in list_export_batches(raw):
        loading.load_upsert(table, raw.where(predicate), label)
    return table.read()


def keep_newest_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate issues across all exports, keeping the latest record per key."""
    table = _create_scratch_warehouse(spark).bronze(ISSUES)
    table.replace(compact(read_raw(spark, data_dir, ISSUES), ISSUES))
    return table.read()


def incremental_append_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to silver each export's commits authored after the high-water mark."""
    return _load_commits_by_watermark(read_raw(spark, data_dir, COMMITS)).read()


def incremental_merge_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each export's newly updated issues into silver, so closed states replace open ones."""
    raw = read_raw(spark, data_dir, ISSUES)
    table = _create_scratch_warehouse(spark).tables["stg_issues"]
    for label, predicate in list_export_batches(raw):
        loading.incremental_merge(
            table, silver.stg_issues(raw.where(predicate)), "updated_at", label
        )
    return table.read()


def backfill_late_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver commits incrementally, backfill late arrivals, and report monthly row counts."""
    raw = read_raw(spark, data_dir, COMMITS)
    return backfill_commits(_load_commits_by_watermark(raw), raw)


def snapshot_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot repository metadata once per export and return its SCD Type 2 history."""
    raw = read_raw(spark, data_dir, REPOSITORIES)
    warehouse = _create_scratch_warehouse(spark)
    for label, predicate in list_export_batches(raw):
        snapshot(warehouse, raw.where(predicate), label)
    return warehouse.read("snap_repositories")


def build_warehouse(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_END
) -> DataFrame:
    """Build and publish all nine models from the raw tables, and report the size of each."""
    warehouse = Warehouse(
        spark, create_scratch_dir(spark, "warehouse"), as_of, bronze_dir=data_dir
    )
    build(warehouse, full_refresh=True)
    published = {
        (
            model,
            layer,
            "view" if model in warehouse.views else "table",
        ): f"{layer}_{model}"
        for layer in ("silver", "gold")
        for model in LAYERS[layer]
    }
    tables = {labels: spark.table(name) for labels, name in published.items()}
    return _report_table_sizes(spark, ["model", "layer", "kind"], tables)


def build_warehouse_incremental(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_END
) -> DataFrame:
    """Append to bronze, update silver incrementally, rebuild gold, and return the fact table."""
    warehouse = _create_scratch_warehouse(spark, as_of)
    recurring.run_incremental(warehouse, read_exports(spark, data_dir))
    return warehouse.read("fact_repo_activity")


def resume_stopped_build(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_END
) -> DataFrame:
    """Simulate a failure between bronze and silver, rerun the job twice, and report table sizes."""
    exports = read_exports(spark, data_dir)
    interrupted = _create_scratch_warehouse(spark, as_of)
    last_export_date = max(export_dates(exports.commits), default=None)

    def fail_on_last_commit_export(source: Source, export_date: date) -> None:
        if source is COMMITS and export_date == last_export_date:
            raise InterruptedError("stopped between bronze and silver")

    with suppress(InterruptedError):
        recurring.run_incremental(
            interrupted, exports, on_load=fail_on_last_commit_export
        )
    for _ in range(2):
        restarted = Warehouse(spark, interrupted.root, as_of)
        recurring.run_incremental(restarted, exports)
    models = ("stg_commits", "stg_issues", "fact_repo_activity", "scoring_repositories")
    tables = {(name,): restarted.read(name) for name in (*LAYERS["bronze"], *models)}
    return _report_table_sizes(spark, ["table_name"], tables)


def build_warehouse_newest_state(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_END
) -> DataFrame:
    """Build the leaderboard from the latest row per key, with closures and no double counting."""
    warehouse = _create_scratch_warehouse(spark, as_of)
    recurring.run_newest_state(warehouse, read_exports(spark, data_dir))
    return warehouse.read("scoring_repositories").select(
        "repo_id",
        *SCORED_METRICS,
        "total_prs_lifetime_lifetime",
        "total_merged_lifetime",
        "total_issues_lifetime",
        "total_issues_closed_lifetime",
        "score_global",
        "repo_rank",
    )


def exports_to_leaderboard(
    spark: SparkSession, data_dir: str, as_of: date = LAST_DELIVERY_DATE
) -> DataFrame:
    """Run the pipeline end to end, from CSV exports to a published, tested leaderboard."""
    warehouse = _create_scratch_warehouse(spark, as_of)
    recurring.run_from_csv(
        warehouse, restore_archive(read_archive(spark, data_dir)), full_refresh=True
    )
    return warehouse.read("scoring_repositories").select(
        "repo_id",
        "language",
        "stars_count",
        "repo_age_days",
        *SCORED_METRICS,
        "pr_merge_ratio",
        "issue_resolution_ratio",
        "score_global",
        "repo_rank",
    )


def refresh_fact_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the fact table from the latest records, recomputing only the affected days."""
    return FactRefresh(spark, create_scratch_dir(spark, "fact")).catch_up(
        read_exports(spark, data_dir)
    )


def refresh_contributors_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the contributor dimension one export at a time, without rereading old activity."""
    refresh = ContributorRefresh(spark, create_scratch_dir(spark, "contributors"))
    return refresh.catch_up(read_exports(spark, data_dir))


def _create_scratch_warehouse(
    spark: SparkSession, as_of: date | None = None
) -> Warehouse:
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"), as_of)


def _load_commits_by_watermark(raw: DataFrame) -> Table:
    table = _create_scratch_warehouse(raw.sparkSession).tables["stg_commits"]
    for label, predicate in list_export_batches(raw):
        batch = silver.stg_commits(raw.where(predicate))
        loading.incremental_append(table, batch, "author_date", label)
    return table


def _load_each_delivery(
    warehouse: Warehouse, data_dir: str, *, full_refresh: bool
) -> DataFrame:
    landing = create_scratch_dir(warehouse.spark, "landing")

    def run_load(run_date: date | None) -> DataFrame:
        report = load_bronze(warehouse, landing, full_refresh=full_refresh)
        return report.select(lit(run_date).cast("date").alias("run_date"), "*").drop(
            "rows_rejected"
        )

    reports = [
        run_load(run_date)
        for run_date in unpack_deliveries(
            read_archive(warehouse.spark, data_dir), landing
        )
    ]
    return union_all(reports) if reports else run_load(None).limit(0)


def _report_table_sizes(
    spark: SparkSession, label_columns: list[str], tables: dict[tuple, DataFrame]
) -> DataFrame:
    """Report each table's labels, row count and, where applicable, distinct repository count."""
    tagged, metadata_rows = [], []
    for labels, df in tables.items():
        repo_col = next(
            (name for name in _REPOSITORY_COLUMNS if name in df.columns), None
        )
        label_exprs = [
            f"'{label}' AS {column}" for label, column in zip(labels, label_columns)
        ]
        tagged.append(
            df.selectExpr(
                *label_exprs, f"string({repo_col or 'NULL'}) AS repo", "true AS is_row"
            )
        )
        metadata_rows.append((*labels, repo_col is not None))
    schema = ", ".join(
        [*(f"{column} string" for column in label_columns), "names_repos boolean"]
    )
    return (
        union_all([*tagged, create_local_df(spark, schema, metadata_rows)])
        .groupBy(*label_columns)
        .agg(
            expr("count(is_row) AS row_count"),
            expr("if(bool_or(names_repos), count(DISTINCT repo), NULL) AS repo_count"),
        )
    )
