"""Streaming job that monitors data quality metrics for each incoming export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from forgeboard.operators.frames import union_all
from forgeboard.runtime.scratch import cached
from forgeboard.schemas import ACTIVITY_SOURCES, COMMITS, Source
from forgeboard.storage.table import Table
from forgeboard.streaming.job import StreamJob

_EXPORT_KEYS = ["table_name", "export_date"]
_RECORD_KEYS = ["table_name", "key"]
_KEYS_SCHEMA = "table_name string, key string, export_date date"
_METRICS_SCHEMA = """table_name string, export_date date, row_count bigint, null_key_rows bigint,
                     new_keys bigint, mark timestamp_ntz, late_rows bigint, latest timestamp_ntz"""


def quality_monitor(
    raw_commits: DataFrame,
    raw_pull_requests: DataFrame,
    raw_issues: DataFrame,
    folder: str,
) -> StreamJob:
    """Log, per table and export, the missing keys, repeated keys and rows behind the mark.

    The mark is the greatest time in the table's earlier exports; a high-water load would lose the
    rows at or before it.
    """
    spark = raw_commits.sparkSession
    keys_table = Table(spark, f"{folder}/keys", _RECORD_KEYS, schema=_KEYS_SCHEMA)
    metrics_table = Table(spark, f"{folder}/figures", schema=_METRICS_SCHEMA)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            keyed_df = batch_df.where("key IS NOT NULL")
            first_seen_df = keyed_df.groupBy(*_RECORD_KEYS).agg(
                F.min("export_date").alias("export_date")
            )
            keys_table.append(
                first_seen_df.join(
                    keys_table.read_matching(keyed_df), _RECORD_KEYS, "left_anti"
                ),
                load_id,
            )
            metrics_table.append(
                _compute_batch_metrics(
                    batch_df, keys_table.read_load(load_id), metrics_table.read()
                ),
                load_id,
            )

    streams = (raw_commits, raw_pull_requests, raw_issues)
    stream_df = union_all(map(_select_keys_and_times, streams, ACTIVITY_SOURCES))
    return StreamJob(
        stream_df, write_batch, metrics_table, folder, summary=_aggregate_by_export
    )


def _select_keys_and_times(raw: DataFrame, source: Source) -> DataFrame:
    return raw.selectExpr(
        f"'{source.name}' AS table_name",
        "export_date",
        " || '#' || ".join(source.keys) + " AS key",
        "author_date AS time" if source is COMMITS else "updated_at AS time",
    )


def _compute_batch_metrics(
    batch_df: DataFrame, new_keys_df: DataFrame, logged: DataFrame
) -> DataFrame:
    export_window = Window.partitionBy("table_name").orderBy("export_date")
    high_water_mark = F.max(F.max("time")).over(
        export_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    timestamps_df = union_all([batch_df, logged.withColumnRenamed("latest", "time")])
    # Small enough to broadcast: one row per table and export.
    high_water_marks_df = broadcast(
        timestamps_df.groupBy(*_EXPORT_KEYS).agg(high_water_mark.alias("mark"))
    )
    records_df = batch_df.join(high_water_marks_df, _EXPORT_KEYS).selectExpr(
        "*", "true AS is_row"
    )
    return (
        union_all(
            [records_df, new_keys_df.selectExpr(*_EXPORT_KEYS, "false AS is_row")]
        )
        .groupBy(*_EXPORT_KEYS)
        .agg(
            expr("count_if(is_row) AS row_count"),
            expr("count_if(is_row AND key IS NULL) AS null_key_rows"),
            expr("count_if(NOT is_row) AS new_keys"),
            expr("max(mark) AS mark"),
            expr("count_if(time <= mark) AS late_rows"),
            expr("max(time) AS latest"),
        )
    )


def _aggregate_by_export(logged: DataFrame) -> DataFrame:
    """Aggregate per-batch metrics by table and export, since an export can span several batches."""
    return logged.groupBy(*_EXPORT_KEYS).agg(
        expr("sum(row_count) AS row_count"),
        expr("sum(null_key_rows) AS null_key_rows"),
        expr("sum(new_keys) AS new_keys"),
        expr("sum(row_count - null_key_rows - new_keys) AS repeated_rows"),
        expr("max(mark) AS mark"),
        expr("sum(late_rows) AS late_rows"),
    )
