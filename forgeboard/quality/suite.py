"""The data tests that every build should pass, declared per table and column."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import cache, partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from forgeboard.operators.frames import create_local_df, union_all
from forgeboard.quality import checks

log = logging.getLogger(__name__)

TableReader = Callable[[str], DataFrame]
DataTest = Callable[[TableReader], DataFrame]


class ColumnTest(NamedTuple):
    """A kind of test, and how it finds the offenders given a reader, a table and a column."""

    kind: str
    offenders: Callable[[TableReader, str, str], DataFrame]


def _repeated(read: TableReader, table: str, column: str) -> DataFrame:
    return checks.check_unique(read(table), [column])


def _missing(read: TableReader, table: str, column: str) -> DataFrame:
    return checks.check_not_null(read(table), column)


UNIQUE = ColumnTest("unique", _repeated)
NOT_NULL = ColumnTest("not_null", _missing)


def accepted_values_test(values: Iterable) -> ColumnTest:
    def offenders(read: TableReader, table: str, column: str) -> DataFrame:
        return checks.check_accepted_values(read(table), column, values)

    return ColumnTest("accepted_values", offenders)


def relationships_test(parent: str, field: str) -> ColumnTest:
    def offenders(read: TableReader, table: str, column: str) -> DataFrame:
        return checks.check_relationships(read(table), column, read(parent), field)

    return ColumnTest("relationships", offenders)


# The tests of single columns, by table and column.
COLUMN_TESTS = {
    "raw_repositories": {"full_name": [UNIQUE, NOT_NULL]},
    "raw_commits": {"sha": [NOT_NULL]},
    "raw_pull_requests": {"pr_number": [NOT_NULL]},
    "raw_issues": {"issue_number": [NOT_NULL]},
    "stg_repositories": {"repo_id": [UNIQUE, NOT_NULL]},
    "stg_commits": {
        "commit_sha": [UNIQUE, NOT_NULL],
        "day_of_week": [NOT_NULL, accepted_values_test(range(7))],
    },
    "stg_pull_requests": {"pr_number": [UNIQUE, NOT_NULL], "repo_id": [NOT_NULL]},
    "stg_issues": {"issue_number": [UNIQUE, NOT_NULL]},
    "dim_repository": {"repo_id": [UNIQUE, NOT_NULL]},
    "scoring_repositories": {
        "repo_id": [UNIQUE, NOT_NULL, relationships_test("dim_repository", "repo_id")],
        "score_global": [NOT_NULL],
        "repo_rank": [NOT_NULL],
    },
}

# Rules over whole tables, with the tables that each is given.
TABLE_TESTS = {
    checks.check_chronology: ["stg_pull_requests", "stg_issues"],
    checks.check_merge_rate: ["scoring_repositories"],
    checks.check_ranking: ["scoring_repositories"],
    checks.check_completeness: [
        "dim_repository",
        "fact_repo_activity",
        "scoring_repositories",
    ],
}


def declared_tests() -> dict[str, DataTest]:
    """Every declared test by name, such as ``unique:stg_commits.commit_sha``."""

    def apply_rule(rule: Callable[..., DataFrame], read: TableReader) -> DataFrame:
        return rule(*map(read, TABLE_TESTS[rule]))

    tests = {
        f"{test.kind}:{table}.{column}": partial(
            test.offenders, table=table, column=column
        )
        for table, columns in COLUMN_TESTS.items()
        for column, column_tests in columns.items()
        for test in column_tests
    }
    return tests | {rule.__name__: partial(apply_rule, rule) for rule in TABLE_TESTS}


def run_suite(
    spark: SparkSession, read: TableReader, tests: Mapping[str, DataTest] | None = None
) -> DataFrame:
    """One row per test: ``test_name``, ``failures`` and ``passed``. ``read`` gives tables by name.

    One aggregate counts the offenders of all tests. A test that can't be planned, for want of its
    table or column, fails with null ``failures`` and leaves the others to run.
    """
    read = cache(read)
    offenders, starting_counts = [], []
    for name, test in (declared_tests() if tests is None else tests).items():
        try:
            offenders.append(
                test(read).select(lit(name).alias("test_name"), expr("1L AS n"))
            )
            starting_counts.append((name, 0))
        except (AnalysisException, FileNotFoundError) as error:
            log.error("data test %s can't run: %s", name, error)
            starting_counts.append((name, None))
    return (
        union_all(
            [
                *offenders,
                create_local_df(spark, "test_name string, n bigint", starting_counts),
            ]
        )
        .groupBy("test_name")
        .agg(expr("sum(n) AS failures"), expr("sum(n) <=> 0 AS passed"))
    )
