"""Build the silver and gold layers from bronze and maintain the repository history."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from forgeboard.models import gold, scoring, silver
from forgeboard.plans.warehouse import Warehouse
from forgeboard.runtime.session import run_concurrently
from forgeboard.schemas import COMMITS, ISSUES, REPOSITORIES, Source
from forgeboard.storage.loading import (
    incremental_append,
    incremental_merge,
    snapshot_scd2,
)


class SilverTable(NamedTuple):
    """A materialized silver model with its transform, incremental loader and watermark column."""

    name: str
    clean: Callable[[DataFrame], DataFrame]
    advance: Callable[..., None]
    time: str


# Commits are immutable, so they are appended; issues can change, so they are merged.
SILVER_TABLES = {
    COMMITS: SilverTable(
        "stg_commits", silver.stg_commits, incremental_append, "author_date"
    ),
    ISSUES: SilverTable(
        "stg_issues", silver.stg_issues, incremental_merge, "updated_at"
    ),
}

_BRONZE_LABEL_PREFIX = "bronze-"


def build(warehouse: Warehouse, *, full_refresh: bool = False) -> None:
    """Bring silver up to date, rebuild gold from it, and publish all nine models."""
    update = partial(update_silver, warehouse, full_refresh=full_refresh)
    run_concurrently(
        warehouse.spark, [partial(update, source) for source in SILVER_TABLES]
    )
    build_gold(warehouse)
    warehouse.publish("silver", "gold")


def update_silver(
    warehouse: Warehouse, source: Source, *, full_refresh: bool = False
) -> None:
    """Apply unprocessed bronze loads to a silver table, filtered by its high-water mark.

    Each silver load is labelled with the last bronze version it covers, so a run interrupted
    between the two layers can resume. A full refresh reloads all of bronze, unfiltered.
    """
    model = SILVER_TABLES[source]
    bronze = warehouse.bronze(source)
    table = warehouse.tables[model.name]
    # External bronze tables are unversioned, so they are read in full on every run.
    bronze_version = bronze.version()
    label = f"{_BRONZE_LABEL_PREFIX}{bronze_version}" if bronze_version else None
    labels = [
        load.label
        for load in table.loads()
        if load.label.startswith(_BRONZE_LABEL_PREFIX)
    ]
    if full_refresh:
        table.replace(model.clean(warehouse.read_bronze(source)), label)
    elif not bronze_version or not labels:
        model.advance(
            table, model.clean(warehouse.read_bronze(source)), model.time, label
        )
    elif labels[-1] != label:
        unprocessed = bronze.read_since(
            int(labels[-1].removeprefix(_BRONZE_LABEL_PREFIX))
        )
        model.advance(table, model.clean(unprocessed), model.time, label)


def build_gold(warehouse: Warehouse) -> None:
    """Fully rebuild the five gold tables, unless their input versions and as-of date match."""
    inputs = ("raw_repositories", "raw_pull_requests", "stg_commits", "stg_issues")
    versions = [str(warehouse.tables[name].version()) for name in inputs]
    label = "_".join([warehouse.as_of.isoformat(), *versions])

    def rebuild_if_stale(name: str, builder: Callable[[Warehouse], DataFrame]) -> None:
        table = warehouse.tables[name]
        if not any(load.label == label for load in table.live_loads()):
            table.replace(builder(warehouse), label)

    run_concurrently(
        warehouse.spark,
        [partial(rebuild_if_stale, *step) for step in _STAR_SCHEMA_BUILDERS.items()],
    )
    rebuild_if_stale("scoring_repositories", _build_scoring_repositories)


def snapshot(
    warehouse: Warehouse,
    repositories: DataFrame | None = None,
    label: str | None = None,
) -> None:
    """Snapshot ``repositories`` (the bronze table by default) into the SCD Type 2 history."""
    current = (
        warehouse.read_bronze(REPOSITORIES) if repositories is None else repositories
    )
    snapshot_scd2(
        warehouse.tables["snap_repositories"], current, REPOSITORIES.recency, label
    )


def _build_dim_repository(warehouse: Warehouse) -> DataFrame:
    return gold.dim_repository(warehouse.read("raw_repositories"), warehouse.as_of)


def _build_dim_contributor(warehouse: Warehouse) -> DataFrame:
    return gold.dim_contributor(
        warehouse.read("stg_commits"), warehouse.read("stg_pull_requests")
    )


def _build_dim_date(warehouse: Warehouse) -> DataFrame:
    return gold.dim_date(warehouse.spark, warehouse.as_of)


def _build_fact_repo_activity(warehouse: Warehouse) -> DataFrame:
    """Build the fact table, sorted by date in each file so date filters can skip row groups."""
    activity = map(warehouse.read, ("stg_commits", "stg_pull_requests", "stg_issues"))
    return gold.fact_repo_activity(*activity).sortWithinPartitions("activity_date")


def _build_scoring_repositories(warehouse: Warehouse) -> DataFrame:
    recent = scoring.recent_activity(
        warehouse.read("fact_repo_activity"), warehouse.as_of
    )
    metrics = scoring.repo_metrics(warehouse.read("dim_repository"), recent)
    return scoring.scoring_repositories(metrics)


_STAR_SCHEMA_BUILDERS = {
    "dim_repository": _build_dim_repository,
    "dim_contributor": _build_dim_contributor,
    "dim_date": _build_dim_date,
    "fact_repo_activity": _build_fact_repo_activity,
}
