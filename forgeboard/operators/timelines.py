"""Time-series window operators for skewed data, where one key may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lag, lead

from forgeboard.functions.calendar import epoch_micros, timedelta_to_micros


def with_next_time(
    df: DataFrame, keys: Sequence[str], time: str, output_col: str
) -> DataFrame:
    """Add the key's next timestamp, or null, as ``output_col``. Timestamps must be unique per key.

    ``lead`` runs within each day first, then across days on only each day's first and last rows.
    A window partition therefore holds at most one day of rows, or two rows per day.
    """
    day_window = Window.partitionBy(*keys, "day").orderBy(time)
    cross_day_window = Window.partitionBy(*keys, "inner_day").orderBy(time)
    return (
        df.withColumn("day", expr(f"date({time})"))
        .withColumns(
            {
                "earlier": lag(time).over(day_window),
                "later": lead(time).over(day_window),
            }
        )
        .withColumn(
            "inner_day", expr("if(earlier IS NULL OR later IS NULL, NULL, day)")
        )
        .select(
            *df.columns,
            coalesce("later", lead(time).over(cross_day_window)).alias(output_col),
        )
    )


def max_within_interval(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value_col: str,
    interval: timedelta,
    **extra_aggs: str,
) -> DataFrame:
    """Return the maximum ``value_col`` within +/- ``interval`` for each key and timestamp.

    ``extra_aggs`` adds named SQL aggregates per key and timestamp; duplicates must not affect them.

    To avoid a self-join, time is split into blocks as long as the full range. Every range is then a
    suffix of one block plus a prefix of the next, so two running maxima give the result.
    """
    radius = timedelta_to_micros(interval)
    # Expand each row into a data point (probe = false) and a lookup (probe = true) per direction.
    backward_sql = f"false, -1, micros, true, -1, micros - {radius}"
    forward_sql = f"false, 1, micros, true, 1, micros + {radius}"
    block_window = Window.partitionBy(*keys, "direction", "block").orderBy("progress")
    return (
        df.withColumn("micros", epoch_micros(time))
        .selectExpr(
            "*", f"stack(4, {backward_sql}, {forward_sql}) AS (probe, direction, spot)"
        )
        .where(f"probe OR {value_col} IS NOT NULL")
        .withColumn("block", expr(f"spot - pmod(spot, {2 * radius})"))
        .withColumn("progress", expr("spot * direction"))
        .withColumn(
            "found", expr(f"max(if(probe, NULL, {value_col}))").over(block_window)
        )
        .where("probe")
        .groupBy(*keys, time)
        .agg(
            *[
                expr(f"{sql} AS {name}")
                for name, sql in {**extra_aggs, value_col: "max(found)"}.items()
            ]
        )
    )


def with_islands(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Add an ``island`` ID grouping a key's intervals that overlap or are within ``max_gap``.

    All of a key's intervals share one window partition, so merge nearby events into intervals first.
    """
    key_window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("breaks", col(start_col) > prev_max_end + max_gap)
        .withColumn("island", count_if("breaks").over(key_window))
        .drop("breaks")
    )
