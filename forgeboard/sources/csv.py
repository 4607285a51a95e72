"""Parse CSV exports into typed rows, matched by header name and validated against the schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, count, expr

from forgeboard.functions.spelling import parse
from forgeboard.operators.frames import create_local_df, quoted
from forgeboard.schemas import Source
from forgeboard.sources.csv_files import CsvFiles

_METADATA_COLUMNS = ("export_date", "file_name", "rejection")

# Column names added downstream by table storage, loads and snapshots.
_RESERVED_COLUMNS = {
    *_METADATA_COLUMNS,
    *("load_id", "load_part", "load_number", "is_offer", "superseded"),
    *("scd_id", "scd_updated_at", "valid_from", "valid_to"),
}

# Candidate types for schema inference, mapped to the SQL type used to parse each.
_INFERRED_TYPES = {
    "boolean": "boolean",
    "bigint": "bigint",
    "timestamp": "timestamp_ntz",
}


def read_csv_family(
    spark: SparkSession, directory: str, source: Source, expect: Sequence[str] = ()
) -> DataFrame:
    """Read valid records from all of a table's CSV files in a directory; see ``parse_records``."""
    files = CsvFiles.in_folder(spark, directory, source.file_pattern)
    return valid_records(parse_records(files, source, expect))


def parse_records(
    files: CsvFiles, source: Source, expect: Sequence[str] = ()
) -> DataFrame:
    """Return typed records with ``export_date``, ``file_name`` and ``rejection`` (null if valid).

    Columns outside the source schema are kept as strings, and those in ``expect`` are included even
    if no file has them. Column names reserved by the warehouse get the suffix ``_in_file``.
    """
    column_names = [
        *source.columns,
        *sorted({*files.with_column, *expect} - set(source.columns)),
    ]
    aliases = [
        f"{name}_in_file" if name in _RESERVED_COLUMNS else name
        for name in column_names
    ]
    value_exprs = [f"value_{i} AS {quoted(alias)}" for i, alias in enumerate(aliases)]
    return _select_with_pushdown_barrier(
        _validate_records(files.records(), source, column_names),
        [*value_exprs, *_METADATA_COLUMNS],
    )


def valid_records(records: DataFrame) -> DataFrame:
    return records.where("rejection IS NULL").drop("rejection")


def rejected_records(records: DataFrame, source: Source) -> DataFrame:
    """Return each rejected record's source table, file name, rejection details and raw text."""
    rejected_df = records.where("rejection IS NOT NULL")
    return rejected_df.selectExpr(
        f"'{source.name}' AS table_name", "file_name", "rejection.*"
    )


def schema_report(files: CsvFiles, source: Source) -> DataFrame:
    """Report each header column's inferred type and the number of files with and without it."""
    records = _validate_records(files.records(), source, list(source.columns))
    parseable_counts = [
        count(parse("text", sql_type)).alias(name)
        for name, sql_type in _INFERRED_TYPES.items()
    ]
    value_stats = (
        valid_records(
            _select_with_pushdown_barrier(records, ["header", "fields", "rejection"])
        )
        .selectExpr("inline(arrays_zip(header, fields)) AS (column_name, text)")
        .where("text <> ''")
        .groupBy("column_name")
        .agg(expr("count(*) AS filled"), *parseable_counts)
    )
    header_stats = create_local_df(
        files.spark,
        "table_name string, column_name string, is_known boolean, files_with bigint",
        [
            (source.name, name, name in source.columns, n)
            for name, n in files.with_column.items()
        ],
    )
    type_cases = " ".join(
        f"WHEN {quoted(name)} THEN '{name}'" for name in _INFERRED_TYPES
    )
    return header_stats.join(value_stats, "column_name", "left").selectExpr(
        *header_stats.columns,
        f"{files.count} - files_with AS files_without",
        "coalesce(filled, 0) AS filled_values",
        f"CASE filled {type_cases} ELSE 'string' END AS inferred_type",
    )


def _validate_records(
    records: DataFrame, source: Source, column_names: Sequence[str]
) -> DataFrame:
    """Add a parsed ``value_<i>`` column for each of ``column_names``, plus ``rejection``."""
    sql_types = [source.columns.get(name, "string") for name in column_names]
    header_positions = {
        f"place_{i}": array_position("header", name)
        for i, name in enumerate(column_names)
    }
    text_exprs = [
        f"nullif(get(fields, int(place_{i}) - 1), '') AS text_{i}"
        for i in range(len(column_names))
    ]
    parsed_values = {
        f"value_{i}": parse(f"text_{i}", sql_type)
        for i, sql_type in enumerate(sql_types)
    }

    rejection_cases = [
        f"WHEN size(fields) <> size(header) THEN {_rejection_struct_sql('field_count')}"
    ]
    for i, (name, sql_type) in enumerate(zip(column_names, sql_types)):
        if sql_type != "string":
            rejection_sql = _rejection_struct_sql("bad_value", f"'{name}'", f"text_{i}")
            rejection_cases.append(
                f"WHEN text_{i} IS NOT NULL AND value_{i} IS NULL THEN {rejection_sql}"
            )
    return (
        records.withColumns(header_positions)
        .selectExpr("*", *text_exprs)
        .withColumns(parsed_values)
        .withColumn("rejection", expr(f"CASE {' '.join(rejection_cases)} END"))
    )


def _rejection_struct_sql(
    reason: str, column_name: str = "NULL", bad_value: str = "NULL"
) -> str:
    return f"""struct('{reason}' AS reason, string({column_name}) AS column_name,
                      string({bad_value}) AS bad_value, record)"""


def _select_with_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select through a generator to block predicate pushdown, which would repeat the parsing."""
    return df.selectExpr(f"inline(array(struct({', '.join(columns)})))")
