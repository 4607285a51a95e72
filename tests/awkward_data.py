"""Generate a small synthetic test dataset that covers edge cases in exports.

Keys have low cardinality and timestamps are coarse, so duplicates and ties are common. Any column
may be null, a third of the rows are skewed to one repository, and some tables are missing exports.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from forgeboard.schemas import (
    COMMITS,
    ISSUES,
    PULL_REQUESTS,
    REPOSITORIES,
    SOURCES,
    Source,
)
from tests.support import make_arrow_table

ARCHIVE_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("delivered_on", pa.date32()),
        ("content", pa.string()),
    ]
)

_EXPORT_DATES = [
    date(2023, 11, 30),
    date(2023, 12, 31),
    date(2024, 2, 29),
    date(2024, 3, 31),
]
_EXPORT_DATES_BY_SOURCE = {
    REPOSITORIES: _EXPORT_DATES[1:],
    COMMITS: _EXPORT_DATES,
    PULL_REQUESTS: [_EXPORT_DATES[0], _EXPORT_DATES[2], _EXPORT_DATES[3]],
    ISSUES: _EXPORT_DATES[:3],
}
_ROW_COUNTS = {REPOSITORIES: 160, COMMITS: 900, PULL_REQUESTS: 400, ISSUES: 600}
_REPOS = [f"org{i % 4}/repo{i}" for i in range(22)]
_REPOS += ["", "Org0/repo0", " a/b", "ａ/é", "😀/x", "ann"]
_LOGINS = [f"user{i}" for i in range(30)] + [
    "ann",
    "Ann",
    "",
    "Unknown",
    "unknown",
    "tidy[bot]",
]
_TEXTS = ["", " padded ", 'say "hi", twice', "two\nlines", "back\\slash\\", "é😀" * 150]
_TEXTS += ['"', "12"]
_EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 30),
    datetime(1970, 1, 1),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 23, 59, 59, 999_999),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
]
# Deliberately corrupted synthetic test values.
_INVALID_VALUES = [
    "12.5",
    " 1",
    "1e3",
    "99999999999999999999",
    "3000000000",
    "yes",
    "2024-02-30 10:00:00",
]
_INVALID_VALUES += [
    "2024-04-01",
    "2024-04-01T24:00:00Z",
    "2024-04-01T10:00:00+2:00",
    "+1",
    "１",
    "7\n",
]


def write_dataset(
    output_dir: Path, tables: dict[Source, list[dict]], files: list[dict]
) -> str:
    for source in SOURCES:
        arrow_table = make_arrow_table(source, tables.get(source, []))
        pq.write_table(arrow_table, output_dir / f"{source.name}.parquet")
    pq.write_table(
        pa.Table.from_pylist(files, ARCHIVE_SCHEMA), output_dir / "export_files.parquet"
    )
    return str(output_dir)


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    tables = {}
    for source, row_count in _ROW_COUNTS.items():
        rows = [
            _generate_row(rng, source, rng.choice(_EXPORT_DATES_BY_SOURCE[source]))
            for _ in range(row_count)
        ]
        tables[source] = rows + rng.sample(rows, row_count // 10)
    return write_dataset(output_dir, tables, _files(rng))


def _generate_row(rng: random.Random, source: Source, export_date: date) -> dict:
    def generate_timestamp() -> datetime:
        if rng.random() < 0.05:
            return min(
                rng.choice(_EDGE_CASE_TIMESTAMPS),
                datetime(export_date.year, export_date.month, 28),
            )
        days_back = rng.choice([0, 1, 1, 1, 2, 30, 31, rng.randrange(400)])
        minutes = rng.choice([0, 59, 61, 120, 121, 240, 600, 1439])
        day_start = datetime(
            export_date.year, export_date.month, export_date.day
        ) - timedelta(days_back)
        return day_start + timedelta(minutes=minutes)

    def generate_value(column: str, data_type: str):
        if rng.random() < (0.35 if column in ("closed_at", "merged_at") else 0.08):
            return None
        if column.endswith("full_name"):
            return _REPOS[0] if rng.random() < 1 / 3 else rng.choice(_REPOS)
        if column.endswith("login"):
            return rng.choice(_LOGINS)
        if data_type == "timestamp_ntz":
            return generate_timestamp()
        if data_type == "boolean":
            return rng.random() < (0.15 if column == "archived" else 0.4)
        if data_type != "string":
            return rng.randrange(-1, 7)
        values_by_column = {
            "sha": [f"{number:040x}" for number in range(500)],
            "state": ["open", "closed", "Open", ""],
            "language": ["Quorl", "Quorl", "Zivvet", "", "Unknown"],
        }
        return rng.choice(values_by_column.get(column, _TEXTS))

    return {
        column: generate_value(column, data_type)
        for column, data_type in source.columns.items()
    } | {"export_date": export_date}


def _files(rng: random.Random) -> list[dict]:
    """Generate two CSV deliveries. The first has no issues export and includes misnamed files."""
    files = []
    for delivery_date in (date(2024, 4, 7), date(2024, 4, 14)):
        for source in SOURCES[: 3 if delivery_date.day == 7 else 4]:
            for suffix, row_count in (("a", 60), ("b é+%20[1]", 25), ("c", 0)):
                file_name = f"{source.name}_{delivery_date:%Y%m%d}_{suffix}.csv"
                content = _generate_csv(rng, source, delivery_date, row_count)
                files.append(
                    {
                        "file_name": file_name,
                        "delivered_on": delivery_date,
                        "content": content,
                    }
                )
    invalid_names = [
        "old_raw_commits_1.csv",
        "raw_commits_1.csv.tmp",
        "RAW_COMMITS_1.csv",
    ]
    invalid_names += ["raw_issues.csv"]
    return files + [{**files[3], "file_name": file_name} for file_name in invalid_names]


def _generate_csv(
    rng: random.Random, source: Source, export_date: date, row_count: int
) -> str:
    header = rng.sample(list(source.columns), len(source.columns) - (row_count != 60))
    header += rng.sample(
        ["verified", "visibility", "build no.", "file_name", "load_id"], 2
    )

    def format_value(value) -> str:
        if rng.random() < 0.01:
            return rng.choice(_INVALID_VALUES)
        if isinstance(value, bool):
            return rng.choice([str.lower, str.upper, str.title])(str(value))
        if isinstance(value, int):
            return rng.choice([f"{value}", f"{value}.0", f"{value:03d}"])
        if isinstance(value, datetime):
            utc_offset = rng.choice(["", "Z", "+02:00", "-00:30", "-11:45"])
            return value.isoformat(rng.choice("T "), "seconds") + utc_offset
        return value or ""

    def format_line(fields: list[str]) -> str:
        escaped_fields = [
            (
                '"' + field.replace('"', '""') + '"'
                if rng.random() < 0.1 or any(char in field for char in ',"\n')
                else field
            )
            for field in fields
        ]
        return ",".join(escaped_fields) + rng.choice(["\n", "\r\n"])

    content = format_line(header)
    for _ in range(row_count):
        row = _generate_row(rng, source, export_date) | {
            "verified": True,
            "visibility": "open",
            "build no.": 3,
        }
        fields = [format_value(row.get(column)) for column in header]
        content += format_line(
            rng.choices([fields, fields[:-1], [*fields, ""]], [40, 1, 1])[0]
        )
        content += rng.choices(["", "\n", "\r\n"], [20, 1, 1])[0]
    return content.rstrip("\r\n") if rng.random() < 0.5 else content
