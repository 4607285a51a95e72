"""Ingest CSV exports from a landing directory into the bronze layer."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forgeboard.operators.frames import all_not_null, create_local_df, union_all
from forgeboard.operators.newest import greatest_per_key
from forgeboard.plans.warehouse import Warehouse
from forgeboard.runtime.scratch import working_space
from forgeboard.runtime.session import run_concurrently
from forgeboard.schemas import COMMITS, ISSUES, PULL_REQUESTS, REPOSITORIES, Source
from forgeboard.sources import csv
from forgeboard.sources.csv_files import CsvFiles
from forgeboard.storage.loading import (
    load_append_new,
    load_newest,
    load_replace,
    load_upsert,
)
from forgeboard.storage.table import Table

log = logging.getLogger(__name__)


class Strategy(Enum):
    """How records are written to an existing table. The value is the mode shown in load reports."""

    REPLACE = "REPLACE"
    APPEND_NEW = "APPEND"
    UPSERT = "UPSERT"
    NEWEST = "NEWEST"


@dataclass(frozen=True)
class LoadRule:
    """Load configuration for one table. ``pattern`` overrides the source's default file pattern."""

    source: Source
    strategy: Strategy
    pattern: str | None = None


class LoadResult(NamedTuple):
    """Result of one table load: the loaded rows, the rejected rows and the resulting table."""

    table_name: str
    mode: str
    file_count: int
    loaded: DataFrame
    rejected: DataFrame
    stored: DataFrame


# Each export is a full snapshot of the repositories, but covers only a time window of activity.
DEFAULT_RULES = (
    LoadRule(REPOSITORIES, Strategy.REPLACE),
    LoadRule(COMMITS, Strategy.APPEND_NEW),
    LoadRule(PULL_REQUESTS, Strategy.APPEND_NEW),
    LoadRule(ISSUES, Strategy.APPEND_NEW),
)


def load_bronze(
    warehouse: Warehouse,
    landing: str,
    *,
    full_refresh: bool = False,
    rules: Sequence[LoadRule] = DEFAULT_RULES,
) -> DataFrame:
    """Load each table according to its rule and report its load mode, file count and row counts."""
    loads = [
        partial(ingest, warehouse, landing, rule, full_refresh=full_refresh)
        for rule in rules
    ]
    return _build_load_report(run_concurrently(warehouse.spark, loads))


def ingest(
    warehouse: Warehouse, landing: str, rule: LoadRule, *, full_refresh: bool = False
) -> LoadResult:
    """Load one table from all matching files in ``landing`` and quarantine invalid records.

    If no files match, nothing changes, even on a full refresh (SKIP). An initial load (CREATE) or
    full refresh (FULL) writes every valid record, or only the latest per key with the ``NEWEST``
    strategy. That strategy stores records with a null key in a separate table.
    """
    source = rule.source
    table = warehouse.bronze(rule.source)
    pattern = rule.pattern or source.file_pattern
    files = CsvFiles.in_folder(warehouse.spark, landing, pattern)
    log.info("%s: %d files match %s", source.name, files.count, pattern)
    if not files.count:
        stored = warehouse.read_bronze(source)
        return LoadResult(
            source.name, "SKIP", 0, stored.limit(0), stored.limit(0), stored
        )

    if not table.exists():
        mode = "CREATE"
    else:
        mode = "FULL" if full_refresh else rule.strategy.value
    quarantine = warehouse.rejected(source)
    with working_space(warehouse.spark) as materialize:
        records = materialize(csv.parse_records(files, source))
        quarantine.replace(csv.rejected_records(records, source))
        valid = csv.valid_records(records)
        if rule.strategy is Strategy.NEWEST:
            load_upsert(
                warehouse.keyless(source),
                valid.where(f"NOT {all_not_null(table.keys)}"),
            )
        _write_records(table, valid, rule, afresh=mode in ("CREATE", "FULL"))
    loaded = table.read_since(table.version() - 1)
    return LoadResult(
        source.name, mode, files.count, loaded, quarantine.read(), table.read()
    )


def _write_records(
    table: Table, records: DataFrame, rule: LoadRule, *, afresh: bool
) -> None:
    if rule.strategy is Strategy.NEWEST and afresh:
        latest = greatest_per_key(records, table.keys, rule.source.recency)
        load_replace(table, latest, grouped=True)
    elif rule.strategy is Strategy.NEWEST:
        load_newest(table, records, rule.source.recency)
    elif rule.strategy is Strategy.REPLACE or afresh:
        load_replace(table, records)
    elif rule.strategy is Strategy.APPEND_NEW:
        load_append_new(table, records)
    else:
        load_upsert(table, records)


def _build_load_report(results: Sequence[LoadResult]) -> DataFrame:
    """Build the load report, tagging rows by metric so that one aggregation computes all counts."""
    metrics = ("rows_loaded", "rows_rejected", "row_count")
    tagged = [
        df.selectExpr(f"'{result.table_name}' AS table_name", f"'{metric}' AS figure")
        for result in results
        for metric, df in zip(metrics, (result.loaded, result.rejected, result.stored))
    ]
    count_exprs = [
        expr(f"count_if(figure = '{metric}') AS {metric}") for metric in metrics
    ]
    load_metadata = create_local_df(
        tagged[0].sparkSession,
        "table_name string, mode string, file_count bigint",
        [(result.table_name, result.mode, result.file_count) for result in results],
    )
    row_counts = union_all(tagged).groupBy("table_name").agg(*count_exprs)
    return load_metadata.join(row_counts, "table_name", "left").fillna(0)
