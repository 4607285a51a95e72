"""Reference DuckDB SQL over the archive, used to verify the CSV queries in tests."""

from __future__ import annotations

from forgeboard.schemas import COMMITS, SOURCES, Source


def source_files_sql(source: Source) -> str:
    return f"SELECT * FROM export_files WHERE file_name GLOB '{source.file_pattern}'"


def try_cast_sql(expr: str, sql_type: str) -> str:
    """Build SQL that casts the string expression ``expr`` to ``sql_type``, or null if invalid."""
    if sql_type == "string":
        return expr
    if sql_type == "boolean":
        return f"if(lower({expr}) IN ('true', 'false'), lower({expr}) = 'true', NULL)"
    if sql_type == "timestamp_ntz":
        hh_mm_pattern = "([01][0-9]|2[0-3]):[0-5][0-9]"
        timestamp_pattern = f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ]{hh_mm_pattern}:[0-5][0-9](Z|[+-]{hh_mm_pattern})?"
        minutes = (
            f"try_cast({expr}[21:22] AS INT) * 60 + try_cast({expr}[24:25] AS INT)"
        )
        offset = f"to_minutes(ifnull(if({expr}[20] = '-', -1, 1) * ({minutes}), 0))"
        return f"""if(regexp_full_match({expr}, '{timestamp_pattern}') AND {expr} NOT LIKE '0000%',
                      try_cast({expr}[1:19] AS TIMESTAMP) - {offset}, NULL)"""
    return f"""if(regexp_full_match({expr}, '-?[0-9]+([.]0)?'),
                  try_cast(split_part({expr}, '.', 1) AS {sql_type}), NULL)"""


def csv_field_sql(column: str) -> str:
    return f"fields[list_position(header, '{column}')]"


def parsed_records_sql(source: Source) -> str:
    """Build SQL that parses a source's records, each with its first rejection reason, if any."""
    invalid_value_cases = " ".join(
        f"WHEN {csv_field_sql(name)} IS NOT NULL AND {try_cast_sql(csv_field_sql(name), sql_type)} IS NULL THEN '{name}'"
        for name, sql_type in source.columns.items()
    )
    return f"""
    WITH lines AS (
        SELECT file_name, delivered_on,
               [regexp_replace(line, '\\r$', '')
                FOR line IN regexp_extract_all(content, '(?:"[^"]*"|[^"\\n])+')
                IF line <> chr(13)] AS lines
        FROM ({source_files_sql(source)})),
    cut AS (
        SELECT file_name, delivered_on,
               [[nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
                 FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
                FOR line IN lines] AS grid
        FROM lines),
    records AS (
        SELECT file_name, delivered_on, grid[1] AS header, unnest(grid[2:]) AS fields FROM cut)
    SELECT *, if(len(fields) = len(header), CASE {invalid_value_cases} END, NULL) AS unfit_column,
           CASE WHEN len(fields) <> len(header) THEN 'field_count'
                WHEN unfit_column IS NOT NULL THEN 'bad_value' END AS reason
    FROM records"""


def valid_records_sql(source: Source, *extra_columns: str) -> str:
    columns = {**source.columns, **dict.fromkeys(extra_columns, "string")}
    select_list = ", ".join(
        f"{try_cast_sql(csv_field_sql(name), sql_type)} AS {name}"
        for name, sql_type in columns.items()
    )
    return f"""SELECT file_name, {select_list}, delivered_on AS export_date
               FROM ({parsed_records_sql(source)}) WHERE reason IS NULL"""


READ_CSV_FAMILY = (
    f"SELECT * EXCLUDE (export_date) FROM ({valid_records_sql(COMMITS, 'verified')})"
)

CSV_REJECTED_RECORDS = " UNION ALL ".join(
    f"""SELECT '{source.name}' AS table_name, file_name, reason, unfit_column AS column_name,
               if(unfit_column IS NULL, NULL, fields[list_position(header, unfit_column)])
                   AS bad_value
        FROM ({parsed_records_sql(source)}) WHERE reason IS NOT NULL"""
    for source in SOURCES
)

CSV_SCHEMA_REPORT = " UNION ALL ".join(f"""
    SELECT '{source.name}' AS table_name, column_name,
           column_name IN {tuple(source.columns)} AS is_known, files_with,
           (SELECT count(*) FROM ({source_files_sql(source)})) - files_with AS files_without,
           count(value) AS filled_values,
           CASE count(value) WHEN 0 THEN 'string'
                WHEN count({try_cast_sql("value", "boolean")}) THEN 'boolean'
                WHEN count({try_cast_sql("value", "bigint")}) THEN 'bigint'
                WHEN count({try_cast_sql("value", "timestamp_ntz")}) THEN 'timestamp'
                ELSE 'string' END AS inferred_type
    FROM (SELECT column_name, count(*) AS files_with
          FROM (SELECT unnest(regexp_extract_all(split_part(content, chr(10), 1), '[^,"\\r]+'))
                       AS column_name
                FROM ({source_files_sql(source)}))
          GROUP BY ALL)
    LEFT JOIN (SELECT unnest(header) AS column_name, unnest(fields) AS value
               FROM ({parsed_records_sql(source)}) WHERE reason IS NULL) USING (column_name)
    GROUP BY column_name, files_with""" for source in SOURCES)
