"""Load, build, test and query a warehouse of code-hosting activity."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from forgeboard.plans import recurring
from forgeboard.plans.backfill import backfill_commits
from forgeboard.plans.build import build, build_gold, snapshot
from forgeboard.plans.loader import DEFAULT_RULES, LoadRule, Strategy, load_bronze
from forgeboard.plans.refresh import ContributorRefresh, FactRefresh
from forgeboard.plans.release import release
from forgeboard.plans.warehouse import LAYERS, Warehouse
from forgeboard.quality.suite import declared_tests
from forgeboard.registry import discover_queries
from forgeboard.runtime.session import create_session
from forgeboard.schemas import COMMITS, SOURCES
from forgeboard.sources.exports import read_exports
from forgeboard.streaming import board, changes, counts, ingest, monitor, sessions
from forgeboard.streaming.job import StreamJob, catch_up_concurrently, watching

REFRESHES = {"fact": FactRefresh, "contributors": ContributorRefresh}
STREAMS = {
    "new-commits": ingest.new_commits,
    "quality-monitor": monitor.quality_monitor,
    "issue-transitions": changes.issue_transitions,
    "repository-history": changes.repository_history,
    "pull-request-comments": changes.pull_request_comments,
    "daily-activity": counts.daily_activity,
    "sliding-commits": counts.sliding_commits,
    "leaderboard": board.leaderboard,
    "commit-sessions": sessions.commit_sessions,
}

# Exit code for failed data tests. Unhandled exceptions exit with 1, and usage errors with 2.
TESTS_FAILED = 3


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _parser().parse_args(argv)
    if args.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name:36}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forgeboard").setLevel(logging.INFO)
    return args.run(spark or create_session(), args) or 0


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of CSV exports into bronze, incrementally by default."""
    warehouse = _open_warehouse(spark, args)
    rules = _build_load_rules(args)
    _show_report(
        load_bronze(
            warehouse, args.landing, full_refresh=args.full_refresh, rules=rules
        )
    )


def _build(spark: SparkSession, args: Namespace) -> None:
    """Update silver from bronze and rebuild gold."""
    build(_open_warehouse(spark, args), full_refresh=args.full_refresh)


def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the current state of the repositories into their history table."""
    snapshot(_open_warehouse(spark, args))


def _test(spark: SparkSession, args: Namespace) -> int:
    """Run the data tests; exit with code 3 if any test fails."""
    warehouse = _open_warehouse(spark, args)
    return _report_test_results(warehouse, recurring.audit(warehouse, args.tolerate))


def _offenders(spark: SparkSession, args: Namespace) -> None:
    """Show the rows that fail a data test."""
    _write_or_show(
        declared_tests()[args.test](_open_warehouse(spark, args).read), args.output
    )


def _run(spark: SparkSession, args: Namespace) -> int:
    """Run load, build, snapshot and test; exit with code 3 if any test fails."""
    warehouse = _open_warehouse(spark, args)
    load_report, passed = recurring.run_from_csv(
        warehouse,
        args.landing,
        full_refresh=args.full_refresh,
        rules=_build_load_rules(args),
        tolerated=args.tolerate,
    )
    _show_report(load_report)
    return _report_test_results(warehouse, passed)


def _release(spark: SparkSession, args: Namespace) -> None:
    """Register the current tables in the catalog under names like gold.dim_repository."""
    print(*release(_open_warehouse(spark, args), args.prefix), sep="\n")


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Process new exports from a folder of raw tables through bronze, silver and gold."""
    run = recurring.run_newest_state if args.newest_state else recurring.run_incremental
    run(_open_warehouse(spark, args), read_exports(spark, args.data))


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill late-arriving commits skipped by silver's high-water mark, and rebuild gold."""
    warehouse = _open_warehouse(spark, args)
    report = backfill_commits(
        warehouse.tables["stg_commits"], warehouse.read_bronze(COMMITS)
    )
    build_gold(warehouse)
    _show_report(report.where("rows_added > 0").orderBy("month"))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each table into a single load and list the unused folders that can be expired."""
    for table in _open_warehouse(spark, args).tables.values():
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh one gold table, writing only the rows changed by new exports."""
    REFRESHES[args.table](spark, args.folder).catch_up(read_exports(spark, args.data))


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Append CSV files to bronze as they land, with exactly-once semantics."""
    warehouse = _open_warehouse(spark, args)
    _await_streams(
        spark,
        [ingest.csv_ingest(warehouse, args.landing, s) for s in SOURCES],
        args.every,
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on new files in a folder of raw tables."""
    job = watching(spark, args.data, STREAMS[args.job], args.folder)
    _await_streams(spark, [job], args.every)
    _write_or_show(job.result(), args.output)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL on a warehouse, using table names like gold_dim_repository."""
    _open_warehouse(spark, args).publish()
    _write_or_show(spark.sql(args.statement), args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of raw tables, or on the bronze tables of a warehouse."""
    date_args = [args.date] if args.date else []
    if date_args and len(signature(args.name).parameters) == 2:
        raise SystemExit(f"the query {args.name.__name__} takes no date")
    _write_or_show(args.name(spark, args.data, *date_args), args.output)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    keys = {table: tuple(columns.split(",")) for table, columns in args.key}
    return Warehouse(
        spark, args.warehouse, args.run_date, bronze_dir=args.bronze, keys=keys
    )


def _build_load_rules(args: Namespace) -> list[LoadRule]:
    strategies = dict(args.strategy)
    patterns = dict(args.pattern)
    rules = []
    for rule in DEFAULT_RULES:
        name = rule.source.name
        rules.append(
            LoadRule(
                rule.source, strategies.get(name, rule.strategy), patterns.get(name)
            )
        )
    return rules


def _report_test_results(warehouse: Warehouse, passed: bool) -> int:
    _show_report(warehouse.read("test_results").orderBy("passed", "test_name"))
    return 0 if passed else TESTS_FAILED


def _await_streams(
    spark: SparkSession, jobs: list[StreamJob], interval: str | None
) -> None:
    if interval is None:
        catch_up_concurrently(spark, jobs)
        return
    for job in jobs:
        job.start(processingTime=interval)
    spark.streams.awaitAnyTermination()


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _show_report(report: DataFrame) -> None:
    report.show(200, truncate=False)


def _per_table(text: str) -> tuple[str, str]:
    table, _, value = text.partition("=")
    if not value or not any(table in names for names in LAYERS.values()):
        raise ArgumentTypeError(
            f"expected TABLE=VALUE with a warehouse table, not {text!r}"
        )
    return table, value


def _strategy(text: str) -> tuple[str, Strategy]:
    table, name = _per_table(text)
    strategies = {strategy.name.lower(): strategy for strategy in Strategy}
    if name not in strategies:
        raise ArgumentTypeError(f"the strategy must be one of {', '.join(strategies)}")
    return table, strategies[name]


def _named_query(name: str) -> Callable[..., DataFrame]:
    if name not in discover_queries():
        raise ArgumentTypeError(
            f"no query is named {name!r}; the command 'queries' lists them"
        )
    return discover_queries()[name]


def _repeatable_option(parse: Callable, metavar: str, text: str) -> dict:
    return {
        "type": parse,
        "action": "append",
        "default": [],
        "metavar": metavar,
        "help": text,
    }


_ARGUMENTS = {
    "landing": {"help": "folder of CSV exports"},
    "data": {"help": "folder of raw Parquet tables"},
    "warehouse": {"help": "folder of the warehouse"},
    "folder": {"help": "folder for the job's tables and state"},
    "table": {"choices": REFRESHES},
    "job": {"choices": STREAMS},
    "name": {"type": _named_query, "help": "a name that the command 'queries' lists"},
    "test": {
        "choices": declared_tests(),
        "metavar": "test",
        "help": "a name that 'test' reports",
    },
    "statement": {"help": "a Spark SQL statement"},
    "--run-date": {
        "type": date.fromisoformat,
        "help": "the day to report on; today by default",
    },
    "--date": {
        "type": date.fromisoformat,
        "help": "the query's run date or cut-off, if any",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild, and don't add to what is stored",
    },
    "--newest-state": {
        "action": "store_true",
        "help": "keep each key's newest row, not its first",
    },
    "--bronze": {"metavar": "DATA", "help": "use this folder of raw tables as bronze"},
    "--strategy": _repeatable_option(
        _strategy, "TABLE=NAME", "replace, append_new, upsert or newest"
    ),
    "--pattern": _repeatable_option(
        _per_table, "TABLE=GLOB", "which files belong to a table"
    ),
    "--key": _repeatable_option(
        _per_table, "TABLE=A,B", "another key for the loads of a table"
    ),
    "--tolerate": _repeatable_option(
        str, "PATTERN", "tests that may fail, such as 'unique:raw_*'"
    ),
    "--prefix": {
        "default": "",
        "help": "what to put before each database's name, such as dev_",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, and look this often: '10 minutes'",
    },
    "--output": {
        "metavar": "FOLDER",
        "help": "write Parquet to this new folder and print nothing",
    },
}

_WAREHOUSE_ARGS = ("warehouse", "--run-date", "--key")
_LOAD_ARGS = ("--full-refresh", "--strategy", "--pattern")
_COMMANDS = {
    "run": (_run, "landing", *_WAREHOUSE_ARGS, *_LOAD_ARGS, "--tolerate"),
    "load": (_load, "landing", *_WAREHOUSE_ARGS, *_LOAD_ARGS),
    "build": (_build, *_WAREHOUSE_ARGS, "--bronze", "--full-refresh"),
    "snapshot": (_snapshot, *_WAREHOUSE_ARGS, "--bronze"),
    "test": (_test, *_WAREHOUSE_ARGS, "--bronze", "--tolerate"),
    "offenders": (_offenders, *_WAREHOUSE_ARGS, "test", "--bronze", "--output"),
    "release": (_release, *_WAREHOUSE_ARGS, "--bronze", "--prefix"),
    "catch-up": (_catch_up, "data", *_WAREHOUSE_ARGS, "--newest-state"),
    "backfill": (_backfill, *_WAREHOUSE_ARGS, "--bronze"),
    "compact": (_compact, *_WAREHOUSE_ARGS),
    "refresh": (_refresh, "table", "data", "folder"),
    "watch": (_watch, "landing", *_WAREHOUSE_ARGS, "--every"),
    "stream": (_stream, "job", "data", "folder", "--every", "--output"),
    "sql": (_sql, *_WAREHOUSE_ARGS, "statement", "--bronze", "--output"),
    "query": (_query, "name", "data", "--date", "--output"),
}


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="forgeboard", description=__doc__)
    parser.set_defaults(bronze=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser
