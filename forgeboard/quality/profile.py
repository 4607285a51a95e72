"""Per-export column profiling to detect drift in null rates, ranges and most frequent values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lag,
    lit,
    struct,
    substring_index,
)

from forgeboard.functions.calendar import epoch_micros
from forgeboard.schemas import Source


def profile_table(raw_df: DataFrame, source: Source) -> DataFrame:
    """Compute exact counts, min, max and mode per export and column in a single scan.

    Counts are partially aggregated map-side, so a frequent value is shuffled only once per task.
    """
    value_structs = [
        _sortable_value(name, data_type) for name, data_type in source.columns.items()
    ]
    null_rate = expr("null_count / row_count")
    column_window = Window.partitionBy("column_name").orderBy("export_date")
    return (
        raw_df.select("export_date", inline(array(*value_structs)))
        .groupBy("export_date", "column_name", "rank", "text")
        .count()
        .groupBy("export_date", "column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(text IS NULL, count, 0)) AS null_count"),
            expr("count(text) AS distinct_count"),
            expr("min(nvl2(text, struct(rank, text), NULL)).text AS min_value"),
            expr("max(nvl2(text, struct(rank, text), NULL)).text AS max_value"),
            expr("min(nvl2(text, struct(-count AS rarity, rank, text), NULL)) AS top"),
        )
        .selectExpr(
            f"'{source.name}' AS table_name",
            "* EXCEPT (top)",
            "top.text AS top_value",
            "zeroifnull(-top.rarity) AS top_count",
        )
        .withColumn("null_share_change", null_rate - lag(null_rate).over(column_window))
    )


def _sortable_value(name: str, data_type: str) -> Column:
    """Build a struct of the column name, a sort key (``rank``) for its type, and its ``text``."""
    text = col(name).cast("string")
    if data_type == "timestamp_ntz":
        sort_key = epoch_micros(name)
        text = substring_index(text, ".", 1)
    else:
        sort_key = lit(0) if data_type == "string" else col(name)
    name_col = lit(name).alias("column_name")
    return struct(name_col, sort_key.cast("long").alias("rank"), text.alias("text"))
