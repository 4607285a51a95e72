"""End-to-end pipelines for scheduled runs. Each can be safely interrupted and restarted."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date
from fnmatch import fnmatchcase
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from forgeboard.operators.frames import all_not_null
from forgeboard.plans.build import SILVER_TABLES, build, snapshot, update_silver
from forgeboard.plans.loader import DEFAULT_RULES, LoadRule, load_bronze
from forgeboard.plans.warehouse import Warehouse
from forgeboard.quality.checks import check_unique
from forgeboard.quality.suite import run_suite
from forgeboard.runtime.session import run_concurrently
from forgeboard.schemas import REPOSITORIES, SOURCES, Source
from forgeboard.sources.exports import Exports, export_dates, export_date_predicate
from forgeboard.storage.loading import load_append_new, load_newest

log = logging.getLogger(__name__)


class RunResult(NamedTuple):
    """A run's load report and whether the run passed its ``audit``."""

    loads: DataFrame
    passed: bool


def run_from_csv(
    warehouse: Warehouse,
    landing: str,
    *,
    full_refresh: bool = False,
    rules: Sequence[LoadRule] = DEFAULT_RULES,
    tolerated: Sequence[str] = (),
) -> RunResult:
    """Load the CSV exports, build the models, snapshot the repositories, and run the data tests."""
    load_report = load_bronze(
        warehouse, landing, full_refresh=full_refresh, rules=rules
    )
    steps = [
        partial(build, warehouse, full_refresh=full_refresh),
        partial(snapshot, warehouse),
    ]
    run_concurrently(warehouse.spark, steps)
    return RunResult(load_report, audit(warehouse, tolerated))


def audit(warehouse: Warehouse, tolerated: Sequence[str] = ()) -> bool:
    """Run the data quality tests, store the results, log failures, and return whether they passed.

    Failures matching a ``tolerated`` pattern, such as ``unique:raw_*``, are only warnings.
    """
    results = warehouse.tables["test_results"]
    results.replace(run_suite(warehouse.spark, warehouse.read).hint("rebalance"))
    failed = sorted(results.read().where("NOT passed").collect())
    for test in failed:
        log.warning(
            "data test %s failed: %s offending rows", test.test_name, test.failures
        )
    return all(
        any(fnmatchcase(test.test_name, pattern) for pattern in tolerated)
        for test in failed
    )


def run_incremental(
    warehouse: Warehouse,
    exports: Exports,
    on_load: Callable[[Source, date], None] | None = None,
) -> None:
    """Append new exports to bronze, update silver by high-water mark, and rebuild gold.

    Each table loads its own exports in order, so exports with the same date may land at different
    times. ``on_load`` is called once an export is in bronze, before silver is updated.

    This is the cheapest strategy, but it is lossy: updates to existing keys, and rows at or before
    the high-water mark, never reach gold. ``run_newest_state`` captures both.
    """

    def process_exports(source: Source) -> None:
        for export_date in export_dates(exports.of(source)):
            _append_export(warehouse, exports, source, export_date)
            if on_load:
                on_load(source, export_date)
            if source in SILVER_TABLES:
                update_silver(warehouse, source)

    run_concurrently(
        warehouse.spark, [partial(process_exports, source) for source in SOURCES]
    )
    build(warehouse)


def _append_export(
    warehouse: Warehouse, exports: Exports, source: Source, export_date: date
) -> None:
    """Idempotently append an export to bronze: all repository rows, or activity with new keys."""
    table = warehouse.bronze(source)
    label = export_date.isoformat()
    if table.has(label):
        return
    batch = exports.of(source).where(export_date_predicate(export_date))
    if source is REPOSITORIES:
        table.append(batch, label, loose=True)
    else:
        load_append_new(table, batch, label)


def run_newest_state(warehouse: Warehouse, exports: Exports) -> None:
    """Merge new exports into bronze, keeping the latest row per key, then rebuild silver and gold.

    Captures closures and late-arriving rows without double counting, regardless of export order.
    """

    def load_null_key_rows(source: Source) -> None:
        null_key_rows = exports.of(source).where(f"NOT {all_not_null(source.keys)}")
        load_append_new(warehouse.keyless(source), null_key_rows)

    def merge_exports(source: Source) -> None:
        table = warehouse.bronze(source)
        for export_date in export_dates(exports.of(source)):
            if not table.has(export_date.isoformat()):
                batch = exports.of(source).where(export_date_predicate(export_date))
                load_newest(
                    table,
                    batch,
                    source.recency,
                    export_date.isoformat(),
                    mostly_newer=True,
                )
        if not check_unique(
            warehouse.read_bronze(source, by_key=True), source.keys
        ).isEmpty():
            raise ValueError(
                f"{table.path} holds a key twice; was it loaded in another way?"
            )

    steps = [
        partial(step, source)
        for step in (merge_exports, load_null_key_rows)
        for source in SOURCES
    ]
    run_concurrently(warehouse.spark, steps)
    build(warehouse, full_refresh=True)
