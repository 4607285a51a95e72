"""Deduplicate records from overlapping exports to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, first, lead, lit, when

from forgeboard.operators.frames import all_not_null, quoted, union_all
from forgeboard.schemas import Source


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return the greatest row per key by ``order``, then by the other columns, with nulls lowest.

    Rows with a null in any key column are dropped. ``extra_aggs`` maps output names to per-key SQL
    aggregates. Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    aggregates = {
        "winner": f"max({_ordering_struct_sql(df, keys, order)})",
        **extra_aggs,
    }
    return (
        df.where(all_not_null(keys))
        .groupBy(*keys)
        .agg(*[expr(f"{sql} AS {name}") for name, sql in aggregates.items()])
        .selectExpr(*unpack_struct("winner", df.columns, keys), *extra_aggs)
    )


def get_latest_records(raw: DataFrame, source: Source, **extra_aggs: str) -> DataFrame:
    """Return the latest record for each non-null key of an exported table."""
    return greatest_per_key(raw, source.keys, source.recency, **extra_aggs)


def get_first_export_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Apply ``greatest_per_key`` to the rows from the earliest export containing each key."""
    ranked = df.withColumn("earliness", expr("-unix_date(export_date)"))
    return greatest_per_key(ranked, keys, ["earliness", *order]).drop("earliness")


def compact(raw: DataFrame, source: Source) -> DataFrame:
    """Return the latest record per key, with the key's row count (``copies``) and ``first_export``.

    Rows with a null in any key column can't be deduplicated, so each is kept with ``copies`` = 1.
    """
    latest = get_latest_records(
        raw, source, copies="count(*)", first_export="min(export_date)"
    )
    null_key_rows = raw.where(f"NOT {all_not_null(source.keys)}")
    return latest.unionByName(
        null_key_rows.selectExpr("*", "1L AS copies", "export_date AS first_export")
    )


def pair_incoming_with_stored(
    batch: DataFrame,
    stored: DataFrame | None,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Pair the greatest row in ``batch`` with the greatest row in ``stored`` per non-null key.

    They are returned as the structs ``offered`` (incoming) and ``held`` (stored), which use the
    ``greatest_per_key`` ordering. A struct is null if the key is missing from its side.
    """
    incoming = batch.withColumn("is_offer", lit(True))
    combined = incoming if stored is None else union_all([incoming, stored])
    struct_sql = _ordering_struct_sql(batch, keys, order)
    return (
        combined.where(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            expr(f"max({struct_sql}) FILTER (WHERE is_offer) AS offered"),
            expr(f"max({struct_sql}) FILTER (WHERE is_offer IS NULL) AS held"),
        )
    )


def get_superseding_records(
    batch: DataFrame,
    stored: DataFrame | None,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Return the batch's greatest row per key if it outranks the stored row or the key is new.

    The ``superseded`` struct holds the non-key columns of the replaced row.

    If ``stored`` is bucketed, pass its bucket count as ``buckets`` to compare within each bucket.
    Unchanged stored rows are then returned too, so one pass yields the buckets' new contents.
    """
    upserts = (
        pair_incoming_with_stored(batch, None if buckets else stored, keys, order)
        .where("held IS NULL OR offered > held")
        .selectExpr(
            *unpack_struct("offered", batch.columns, keys), "held AS superseded"
        )
    )
    if not buckets:
        return upserts
    # A union of co-partitioned inputs preserves partitioning, so the stored rows aren't shuffled.
    return _resolve_key_conflicts(upserts.repartition(buckets, *keys), stored, keys)


def unpack_struct(
    struct: str, columns: Sequence[str], keys: Sequence[str]
) -> list[str]:
    """Return select expressions that restore ``columns`` from the keys and a struct of the rest."""
    return [
        quoted(name) if name in keys else f"{struct}.{quoted(name)}" for name in columns
    ]


def _resolve_key_conflicts(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep a key's single incoming row if it outranks all stored rows, else the stored rows."""
    order_columns = incoming.schema["superseded"].dataType.names
    incoming = incoming.withColumn("is_offer", lit(True))
    stored = stored.withColumn("is_offer", lit(False))
    descending_order = [desc(quoted(name)) for name in order_columns]
    key_window = Window.partitionBy(*keys).orderBy(*descending_order, "is_offer")
    keep_incoming = first("is_offer").over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_update = col("is_offer") & lead("is_offer").over(key_window).isNotNull()
    next_row = F.struct(
        *[lead(quoted(name)).over(key_window).alias(name) for name in order_columns]
    )
    superseded = when(is_update, next_row).otherwise(col("superseded"))
    return (
        union_all([incoming, stored])
        .withColumns({"offer_wins": keep_incoming, "superseded": superseded})
        .where("is_offer = offer_wins")
        .drop("is_offer", "offer_wins")
    )


def _ordering_struct_sql(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> str:
    tie_breakers = [name for name in df.columns if name not in (*keys, *order)]
    return f"struct({', '.join(map(quoted, [*order, *tie_breakers]))})"
