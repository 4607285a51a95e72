"""Strategies for loading a batch into a stored table.

Each load is a single atomic write. Passing a batch ``label`` also makes it idempotent: the batch
is skipped if the table already has that label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forgeboard.operators.frames import all_not_null
from forgeboard.operators.history import version_changes
from forgeboard.operators.joins import (
    is_evenly_distributed,
    anti_join_mostly_new,
    anti_join_known_keys,
)
from forgeboard.operators.key_filter import KeyBloomFilter
from forgeboard.operators.newest import greatest_per_key, get_superseding_records
from forgeboard.runtime.scratch import cached
from forgeboard.runtime.session import broadcast_limit
from forgeboard.storage.table import Table


def load_replace(
    table: Table, batch: DataFrame, label: str | None = None, *, grouped: bool = False
) -> None:
    """Overwrite the table with the batch, without deduplicating. See ``Table`` for ``grouped``."""
    if not table.has(label):
        table.replace(batch, label, grouped=grouped)


def load_append_new(table: Table, batch: DataFrame, label: str | None = None) -> None:
    """Append rows whose key is not yet in the table. Intended for immutable facts such as commits.

    New keys are not deduplicated within the batch, and rows with a null key column are all added.

    New rows are written without a shuffle, and a broadcast Bloom filter of the batch's keys selects
    the existing keys to compare against. Bucketing requires a full shuffle, so a table is bucketed
    only on compaction or when a batch is too large for the Bloom filter.
    """
    if table.has(label):
        return
    if not table.exists():
        skip_shuffle = not table.has_parts() and broadcast_limit(batch.sparkSession) > 0
        table.append(batch, label, loose=skip_shuffle)
    elif not table.has_parts() and (
        bloom_filter := KeyBloomFilter.of(batch, table.keys)
    ):
        with cached(
            bloom_filter.passing(table.read().select(*table.keys))
        ) as existing_keys_df:
            table.append(
                anti_join_mostly_new(batch, existing_keys_df, table.keys),
                label,
                loose=True,
            )
    else:
        # Unless the keys are skewed, one shuffle serves both the anti join and the bucketed write.
        grouped = table.has_many_buckets() and is_evenly_distributed(batch, table.keys)
        new_df = anti_join_known_keys(
            batch, table.read_matching(batch), table.keys, grouped=grouped
        )
        table.append(new_df, label, grouped=grouped)


def load_upsert(table: Table, batch: DataFrame, label: str | None = None) -> None:
    """Upsert the batch, replacing rows with matching keys even if the incoming rows are older."""
    table.upsert(batch, label)


def load_newest(
    table: Table,
    batch: DataFrame,
    order: Sequence[str],
    label: str | None = None,
    *,
    keep_superseded: bool = False,
    mostly_newer: bool = False,
) -> None:
    """Keep the latest row per key by ``order``, tolerating replayed and out-of-order batches.

    Rows with a null key column are dropped. With ``keep_superseded``, each row stores the row it
    replaced in a ``superseded`` column, so downstream jobs can retract that row's contribution.

    The table is read once to compare rows and again to rewrite the changed partitions. A
    ``mostly_newer`` batch is expected to change every bucket it touches, so one pass does both.
    """
    if not table.has(label):
        buckets = table.make_room(batch) if mostly_newer else None
        existing_df = (
            table.read_matching(batch, whole_buckets=bool(buckets))
            if table.exists()
            else None
        )
        latest_df = get_superseding_records(
            batch, existing_df, table.keys, order, buckets=buckets
        )
        latest_df = latest_df if keep_superseded else latest_df.drop("superseded")
        table.upsert(latest_df, label, grouped=True, whole_buckets=bool(buckets))


def incremental_append(
    table: Table, batch: DataFrame, time: str, label: str | None = None
) -> None:
    """Append rows after the table's high-water mark, without checking for duplicate keys.

    Monthly tables are written without a shuffle: each task writes one file per month in its input.
    """
    table.append(_filter_after_watermark(table, batch, time), label, loose=True)


def incremental_merge(
    table: Table, batch: DataFrame, time: str, label: str | None = None
) -> None:
    """Upsert the latest row per key after the table's high-water mark.

    Qualifying rows with a null key column never match and are all inserted.
    """
    incremental_df = _filter_after_watermark(table, batch, time)
    null_key_df = incremental_df.where(f"NOT {all_not_null(table.keys)}")
    latest_df = greatest_per_key(incremental_df, table.keys, [time])
    table.upsert(latest_df.unionByName(null_key_df), label, advancing=True)


def snapshot_scd2(
    history: Table,
    snapshot_df: DataFrame,
    order: Sequence[str],
    label: str | None = None,
) -> None:
    """Close and open versions in an SCD Type 2 table keyed by a natural key and ``valid_from``."""
    if not history.has(label):
        natural_keys = [name for name in history.keys if name != "valid_from"]
        existing_df = history.read() if history.exists() else None
        history.upsert(
            version_changes(existing_df, snapshot_df, natural_keys, order), label
        )


def _filter_after_watermark(table: Table, batch: DataFrame, time: str) -> DataFrame:
    """Return rows strictly after the table's high-water mark, or all rows if it has none."""
    if not table.exists():
        return batch
    watermark = table.read_latest(time).agg(F.max(time)).scalar()
    return batch.where(watermark.isNull() | (col(time) > watermark))
