"""Tests for reading CSV exports. All file contents, including the corrupt ones, are synthetic."""

import csv as plain_csv
import gzip
import io
import os
import random
from collections import Counter
from datetime import date, datetime, timezone

import pyarrow.parquet as pq
import pytest

from forgeboard.functions.spelling import parse
from forgeboard.operators.frames import create_local_df
from forgeboard.schemas import COMMITS, ISSUES
from forgeboard.sources import csv, csv_files
from forgeboard.sources.archive import read_archive, restore_archive
from forgeboard.sources.csv_files import CsvFiles
from tests.support import at, collect_sorted


@pytest.fixture
def family(spark):
    return lambda directory, source: CsvFiles.in_folder(
        spark, str(directory), source.file_pattern
    )


@pytest.mark.parametrize(
    ("sql_type", "values", "unfit"),
    [
        (
            "int",
            {"12": 12, "-007": -7, "12.0": 12, "2147483647": 2147483647},
            ["2147483648", "12.5", "12.00", "12.", "+1", " 1", "1\n", "1e3", "１", "-"],
        ),
        ("bigint", {"-9223372036854775808.0": -(2**63)}, ["9223372036854775808"]),
        (
            "boolean",
            {"true": True, "FALSE": False, "tRue": True},
            ["t", "yes", "1", "true "],
        ),
        (
            "timestamp_ntz",
            {
                "2024-04-01T10:00:00Z": at("04-01 10:00"),
                "2024-03-10 02:30:00": at("03-10 02:30"),
                "2024-03-01T01:00:00+02:00": at("02-29 23:00"),
                "2024-04-01 10:00:00-00:30": at("04-01 10:30"),
            },
            [
                "2023-02-29 10:00:00",
                "2024-04-01",
                "2024-04-01T24:00:00Z",
                "2024-04-01 10:00:00.5",
            ],
        ),
    ],
)
def test_parse_accepts_only_export_formats(spark, sql_type, values, unfit):
    expected = values | dict.fromkeys(unfit)
    input_df = create_local_df(spark, "text string", [(text,) for text in expected])
    assert dict(input_df.select("text", parse("text", sql_type)).collect()) == expected


def test_aligns_columns_by_name_and_preserves_text(family, tmp_path):
    contents = {
        "raw_commits_1.csv": '\ufeffsha,message\r\na,"two\nlines, ""quoted"""\r\n\r\nb,""\n',
        "raw_commits_2 [é+%20].csv": '"message",verified,sha\n back\\ ,yes,c\n,,',
        "raw_commits_3.csv": "sha,file_name\n",
        "old_raw_commits_4.csv": "sha\nstray\n",
        "raw_commits_5.csv.tmp": "sha\nstray\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    files = family(tmp_path, COMMITS)
    assert (files.count, files.with_column["message"]) == (3, 2)
    commits_df = csv.valid_records(csv.parse_records(files, COMMITS))
    assert "file_name_in_file" in commits_df.columns
    assert collect_sorted(commits_df, "sha", "message", "verified", "file_name") == [
        (None, None, None, "raw_commits_2 [é+%20].csv"),
        ("a", 'two\nlines, "quoted"', None, "raw_commits_1.csv"),
        ("b", None, None, "raw_commits_1.csv"),
        ("c", " back\\ ", "yes", "raw_commits_2 [é+%20].csv"),
    ]


def test_distinguishes_line_endings_from_quoted_carriage_returns(family, tmp_path):
    content = '\r\n\nsha,message\r\na,"x\r"\nb,"x\r"\r\nc,x\r\n\r\nd,"\r\n"\ne, x \n f,'
    (tmp_path / "raw_commits_1.csv").write_bytes(content.encode())
    parsed_df = csv.parse_records(family(tmp_path, COMMITS), COMMITS)
    expected = [
        (" f", None),
        ("a", "x\r"),
        ("b", "x\r"),
        ("c", "x"),
        ("d", "\r\n"),
        ("e", " x "),
    ]
    assert collect_sorted(parsed_df, "sha", "message") == expected
    assert csv.rejected_records(parsed_df, COMMITS).isEmpty()


def test_random_files_of_varying_size_round_trip(family, tmp_path):
    rng, expected = random.Random(3), Counter()
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "é🙂",
        "#",
        "long text " * 30,
    ]
    for file_index, n_records in enumerate([*range(40), 60_000]):
        lines = ["x,y,z"]
        for _ in range(n_records):
            n_fields = rng.choice([2, 3, 3, 3, 4])
            row = [
                "".join(rng.choices(tokens, k=rng.randrange(4)))
                for _ in range(n_fields)
            ]
            buffer = io.StringIO()
            plain_csv.writer(buffer).writerow(row)
            lines.append(buffer.getvalue().removesuffix("\r\n"))
            expected[lines[-1], *row] += 1
        content = "".join(rng.choice(["\n", "\r\n", "\n\r\n"]) + line for line in lines)
        line_ending = rng.choice(["", "\n", "\r\n"])
        (tmp_path / f"raw_commits_{file_index}.csv").write_bytes(
            (content + line_ending).encode()
        )
    records = family(tmp_path, COMMITS).records().select("record", "fields").collect()
    assert (
        Counter((text, *(field or "" for field in row)) for text, row in records)
        == expected
    )


def test_reads_only_root_and_dated_subdirectories(family, tmp_path):
    landing_dir = tmp_path / "a [landing]"
    for subdir in (".", "2024-04-07", "backup", "backup/2024-04-07", "2024-04-07/old"):
        (landing_dir / subdir).mkdir(exist_ok=True)
        (landing_dir / subdir / "raw_commits_1.csv").write_text(f"sha\n{subdir}\n")
    files = family(landing_dir, COMMITS)
    assert files.count == 2
    assert collect_sorted(csv.parse_records(files, COMMITS), "sha") == [
        (".",),
        ("2024-04-07",),
    ]


def test_rejected_record_reports_first_invalid_column_in_schema_order(family, tmp_path):
    lines = ["comments,issue_number,state", "1,2,", "1,2", "1,2,open,", "many,two,open"]
    (tmp_path / "raw_issues_1.csv").write_text("\n".join(lines))
    parsed_df = csv.parse_records(family(tmp_path, ISSUES), ISSUES)
    assert collect_sorted(csv.valid_records(parsed_df), "comments", "issue_number") == [
        (1, 2)
    ]
    rejected_df = csv.rejected_records(parsed_df, ISSUES)
    assert collect_sorted(
        rejected_df, "record", "reason", "column_name", "bad_value"
    ) == [
        ("1,2", "field_count", None, None),
        ("1,2,open,", "field_count", None, None),
        ("many,two,open", "bad_value", "issue_number", "two"),
    ]


def test_export_date_uses_directory_name_or_falls_back_to_mtime(family, tmp_path):
    (tmp_path / "2024-04-07").mkdir()
    (tmp_path / "2024-04-07" / "raw_commits_1.csv").write_text("sha\na\n")
    (tmp_path / "raw_commits_2.csv").write_text("sha\nb\n")
    mtime = datetime(2024, 5, 1, 0, 30, tzinfo=timezone.utc).timestamp()
    os.utime(tmp_path / "raw_commits_2.csv", (mtime, mtime))
    parsed_df = csv.parse_records(family(tmp_path, COMMITS), COMMITS)
    expected = [("a", date(2024, 4, 7)), ("b", date(2024, 5, 1))]
    assert collect_sorted(parsed_df, "sha", "export_date") == expected


def test_reads_file_with_timestamp_in_name(family, tmp_path):
    name = "raw_commits_2024-04-07T10:00.csv"
    (tmp_path / name).write_text("sha\na\n")
    parsed_df = csv.parse_records(family(tmp_path, COMMITS), COMMITS)
    assert collect_sorted(parsed_df, "file_name", "sha") == [(name, "a")]


def test_long_field_is_not_truncated(family, tmp_path):
    message = 'a "quoted" word,\n' * 100_000
    escaped = message.replace('"', '""')
    (tmp_path / "raw_commits_1.csv").write_text(f'sha,message\na,"{escaped}"\n')
    assert (
        csv.parse_records(family(tmp_path, COMMITS), COMMITS).first().message == message
    )


def test_fields_match_stdlib_csv_reader(spark, family, awkward_dir):
    expected = Counter()
    for file in pq.read_table(f"{awkward_dir}/export_files.parquet").to_pylist():
        if file["file_name"].startswith("raw_commits_2024"):
            header, *rows = filter(
                None, plain_csv.reader(io.StringIO(file["content"], newline=""))
            )
            expected.update((*header, *row) for row in rows if len(row) == len(header))

    records_df = family(
        restore_archive(read_archive(spark, awkward_dir)), COMMITS
    ).records()
    valid_rows = records_df.where("size(fields) = size(header)").collect()
    assert expected.total() > 100
    assert (
        Counter(
            (*row.header, *(text or "" for text in row.fields)) for row in valid_rows
        )
        == expected
    )


def test_schema_report_counts_files_and_values(family, tmp_path):
    (tmp_path / "raw_commits_small.csv").write_text("sha\na\n")
    (tmp_path / "raw_commits_large.csv").write_text("verified,sha\n" + "true,b\n" * 5)
    files = family(tmp_path, COMMITS)
    assert collect_sorted(csv.schema_report(files, COMMITS).drop("table_name")) == [
        ("sha", True, 2, 0, 6, "string"),
        ("verified", False, 1, 1, 5, "boolean"),
    ]


def test_reads_gzip_compressed_files(spark, tmp_path):
    (tmp_path / "raw_commits_1.csv.gz").write_bytes(
        gzip.compress(b"message,sha\nfix,a\n")
    )
    files = CsvFiles.in_folder(spark, str(tmp_path), "raw_commits_*.csv.gz")
    assert collect_sorted(csv.parse_records(files, COMMITS), "sha", "message") == [
        ("a", "fix")
    ]


def test_headerless_files_exceed_column_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_COLUMNS", 5)
    for file_index in range(3):
        (tmp_path / f"raw_commits_{file_index}.csv").write_text(
            f"a{file_index},b{file_index}\n"
        )
    with pytest.raises(ValueError, match="header names"):
        csv.read_csv_family(spark, str(tmp_path), COMMITS)


def test_restore_archive_rejects_path_traversal(spark):
    schema = "file_name string, delivered_on date, content string"
    archive_df = create_local_df(
        spark, schema, [("../escaped.csv", date(2024, 4, 7), "sha\n")]
    )
    with pytest.raises(Exception, match="not a plain file name"):
        restore_archive(archive_df)
