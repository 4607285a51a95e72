"""Helpers for building small DataFrames and for comparing Spark results with DuckDB's."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from io import StringIO
from threading import Lock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from forgeboard.schemas import SOURCES, Source
from forgeboard.sources.exports import Exports
from forgeboard.storage.layout import Bucketed, MonthlyLayout
from forgeboard.storage.table import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str | None) -> datetime | None:
    """Parse an ISO timestamp, defaulting the year to 2024 if it is omitted."""
    return text and datetime.fromisoformat(
        text if text[:4].isdigit() else f"2024-{text}"
    )


def make_arrow_table(source: Source, rows: list[dict]) -> pa.Table:
    """Build a raw Arrow table. ``export_date`` defaults to 2024-03-31, other columns to null."""
    fields = [
        (name, _ARROW_TYPES[sql_type]) for name, sql_type in source.columns.items()
    ]
    schema = pa.schema([*fields, ("export_date", pa.date32())])
    return pa.Table.from_pylist(
        [{"export_date": date(2024, 3, 31), **row} for row in rows], schema
    )


def make_raw_df(spark: SparkSession, source: Source, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(source, rows), source.schema)


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts, parsing timestamp columns (detected by name) with ``at``."""
    names = columns.split()
    ts_cols = {
        name
        for name in names
        if name.endswith(("_at", "author_date", "committer_date"))
    }
    return [
        {
            name: at(cell) if name in ts_cols else cell
            for name, cell in zip(names, row, strict=True)
        }
        for row in rows
    ]


def make_exports(spark: SparkSession, **rows: list[dict]) -> Exports:
    tables = zip(SOURCES, Exports._fields)
    return Exports(
        *(make_raw_df(spark, source, rows.get(name, [])) for source, name in tables)
    )


def to_multiset(rows: DataFrame) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(tuple(row) for row in rows.collect())


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    collected = [tuple(row) for row in rows.select(*columns or "*").collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def plan_of(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def count_shuffles(column: str, plan: str) -> int:
    """Count the shuffles in a plan with an input column matching the regex ``column``."""
    return len(re.findall(rf"\) Exchange\nInput .*\b(?:{column})#", plan))


def capture_table_write_plans(monkeypatch) -> dict[str, list[str]]:
    """Capture the plans of subsequent writes to bucketed or partitioned tables, by table name."""
    # Tables are written concurrently and plans are captured from the shared stdout, hence the lock.
    plans, explain_lock = defaultdict(list), Lock()
    for layout_cls in (Bucketed, MonthlyLayout):

        def capture_and_save(self, rows, folder, original_save=layout_cls.save):
            with explain_lock:
                plans[folder.split("/")[-2]].append(plan_of(rows))
            original_save(self, rows, folder)

        monkeypatch.setattr(layout_cls, "save", capture_and_save)
    return plans


def capture_all_write_plans(monkeypatch) -> list[str]:
    """Capture the plans of all subsequent writes, whether to a table or to scratch space."""
    plans = []
    explain_lock = Lock()
    original_init = DataFrameWriter.__init__

    def capture_and_init(self, rows):
        with explain_lock:
            plans.append(plan_of(rows))
        original_init(self, rows)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_and_init)
    return plans


def count_scans(dir_pattern: str, plans: list[str]) -> int:
    """Count the scans in the plans that read a directory matching the regex ``dir_pattern``."""
    return len(
        re.findall(rf"^Location: .*/(?:{dir_pattern})\b", "".join(plans), re.MULTILINE)
    )


@contextmanager
def stopping_before_write(monkeypatch, table: str, label: str = "") -> Iterator[None]:
    """Inject a failure before a write to ``table`` and assert that the block raises it.

    Only loads whose label starts with ``label`` fail.
    """
    original_write = Table._write

    def fail_or_write(self, rows, kind, load_label, loads, **options):
        if self.path.endswith(f"/{table}") and (load_label or "").startswith(label):
            raise RuntimeError("stopped by the test")
        original_write(self, rows, kind, load_label, loads, **options)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "_write", fail_or_write)
        yield


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in [source.name for source in SOURCES] + ["export_files"]:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(sql))


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(
    actual_df: DataFrame, sql: str, data_dir: str, *, allow_more_columns: bool = False
) -> None:
    """Assert that column names, order, types and rows match DuckDB's, within float tolerance."""
    expected = run_sql(sql, data_dir)
    if allow_more_columns:
        actual_df = actual_df.select(*expected.column_names)
    assert actual_df.columns == expected.column_names
    assert [
        _ARROW_TYPES[sql_type] for _, sql_type in actual_df.dtypes
    ] == expected.schema.types
    assert_same_rows([tuple(row) for row in actual_df.collect()], _to_tuples(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))
