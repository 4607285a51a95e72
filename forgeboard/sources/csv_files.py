"""Read CSV files as records of string fields, each paired with the header of its source file.

Spark's CSV reader maps columns by position across all files in a read, so it would silently
misalign values when headers differ. Here it is only used to split files into records, in one scan
regardless of file size. Fields are parsed with ``from_csv`` and joined to their file's header.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    from_csv,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    replace,
    transform,
)

from forgeboard.operators.joins import join_spread
from forgeboard.runtime.files import FileSystemClient, escape_glob
from forgeboard.runtime.scratch import stash
from forgeboard.sources.exports import UNLIMITED_FILE_AGE

# More distinct column names than this means headers are missing and data is being read as names.
MAX_COLUMNS = 200

_DIALECT = {"escape": '"'}

# Hadoop looks up a checksum file for each local file, which fails if the file name has a colon.
_WITHOUT_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_records(
    spark: SparkSession,
    folder: str,
    pattern: str,
    *,
    skip_first: bool = False,
    watch: bool = False,
) -> DataFrame:
    """Read each raw ``record`` of the matching files, with its ``path`` and ``modified`` time.

    Only files directly in the folder or in a date subfolder such as ``2024-04-07`` are included.
    ``skip_first`` drops the first record of each file, and ``watch`` returns a stream of new files.
    A blank line ending in CRLF produces an empty record.
    """
    # No record fits this schema, so each lands intact in the corrupt record column, minus LF/CRLF.
    oversized_schema = ", ".join(f"field_{i} string" for i in range(MAX_COLUMNS + 1))
    reader = (
        spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        if watch
        else spark.read
    )
    reader = reader.options(lineSep="\n", multiLine=True, header=skip_first, **_DIALECT)
    reader = reader.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    reader = reader.options(**_WITHOUT_LOCAL_CHECKSUMS)
    raw_df = reader.csv(
        escape_glob(folder),
        f"{oversized_schema}, whole string",
        columnNameOfCorruptRecord="whole",
    )

    depth = len(
        re.findall("/+", FileSystemClient(spark, folder).qualified(folder) + "/")
    )
    path = col("_metadata.file_path")
    is_export_path = path.rlike(
        rf"^(?:[^/]*+/++){{{depth}}}(?:\d{{4}}-\d\d-\d\d/)?[^/]*+$"
    )
    return raw_df.where(is_export_path).select(
        path.alias("path"),
        col("_metadata.file_modification_time").alias("modified"),
        coalesce("whole", concat_ws("", "field_0", lit("," * MAX_COLUMNS))).alias(
            "record"
        ),
    )


class CsvFiles:
    """A set of CSV files built from ``read_records`` output. Headers are read on construction.

    ``count`` is the number of files, and ``with_column`` maps each column name to its file count.
    Only this header summary is collected to the driver. ``body`` is ``records`` without the first
    record of each file; it can be omitted for a micro-batch, whose row order is deterministic.
    """

    def __init__(self, records: DataFrame, body: DataFrame | None = None):
        self.spark = records.sparkSession
        indexed_df = records.withColumn("serial", monotonically_increasing_id())
        self._body = indexed_df
        self._is_header = "serial = header_serial"
        if body is not None:
            # If a file starts with a blank line, identify its header by matching the text.
            self._body = body
            self._is_header = "starts_blank AND record = line"
        self._headers = stash(_headers(indexed_df))
        column_stats = (
            self._headers.select(posexplode("header").alias("place", "name"))
            .groupBy("name")
            .agg(
                *map(
                    expr,
                    ["count(*)", "count_if(place = 0) AS firsts", "max(place) AS last"],
                )
            )
            .limit(MAX_COLUMNS + 1)
            .collect()
        )
        self.count = sum(row.firsts for row in column_stats)
        self.with_column = {
            name: file_count for name, file_count, *_ in column_stats if name
        }
        self._width = 1 + max((row.last for row in column_stats), default=0)
        if max(len(column_stats), self._width) > MAX_COLUMNS:
            raise ValueError(f"the files have more than {MAX_COLUMNS} header names")

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str, pattern: str) -> CsvFiles:
        records = read_records(spark, folder, pattern)
        return cls(records, read_records(spark, folder, pattern, skip_first=True))

    def records(self) -> DataFrame:
        """Return each data record with its file name, export date, header and parsed fields."""
        body_df = self._body.where("record <> ''")
        joined_df = join_spread(
            body_df, self._headers, ["path"], condition=f"NOT ({self._is_header})"
        )
        fields = _fields(col("record"), self._width).alias("fields")
        return joined_df.select("file_name", "export_date", "header", "record", fields)


def _headers(indexed_df: DataFrame) -> DataFrame:
    """Return one header row per file, dated by its subfolder or else its UTC modification time."""
    folder_date = (
        r"try_cast(regexp_extract(path, r'/(\d{4}-\d\d-\d\d)/[^/]*\z') AS date)"
    )
    modified_date = "date_from_unix_date(int(unix_seconds(modified) div 86400))"
    non_blank_serial = expr("if(record = '', NULL, serial)")
    # Each file has one timestamp; collect_set forces hash aggregation to avoid sorting all records.
    return (
        indexed_df.groupBy("path")
        .agg(
            array_max(collect_set("modified")).alias("modified"),
            F.min("serial").alias("first_serial"),
            F.min(non_blank_serial).alias("header_serial"),
            min_by("record", non_blank_serial).alias("line"),
        )
        .where("header_serial IS NOT NULL")
        .select(
            *("path", "header_serial", "line"),
            expr("first_serial < header_serial AS starts_blank"),
            expr(
                "url_decode(replace(substring_index(path, '/', -1), '+', '%2B')) AS file_name"
            ),
            expr(f"coalesce({folder_date}, {modified_date}) AS export_date"),
            _fields(ltrim("line", lit("\ufeff")), MAX_COLUMNS).alias("header"),
        )
    )


def _fields(record: Column, width: int) -> Column:
    """Parse a record into an array of at most ``width + 1`` fields, with nulls for empty ones.

    The parser pads short records with nulls, so the field count is derived from the delimiters:
    the commas in the record minus those inside its values.
    """
    field_names = [f"field_{i}" for i in range(width + 1)]

    def count_commas(text: Column) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(",")))

    def trim_padding(values: Column) -> Column:
        return F.slice(
            values, 1, 1 + count_commas(record) - count_commas(array_join(values, ""))
        )

    # Wrap in a single-element array so the record is parsed once and the result reused.
    parsed = array(
        from_csv(record, ", ".join(f"{name} string" for name in field_names), _DIALECT)
    )
    struct_to_array = expr(
        f"parsed -> array({', '.join(f'parsed.{name}' for name in field_names)})"
    )
    return transform(call_function("transform", parsed, struct_to_array), trim_padding)[
        0
    ]
