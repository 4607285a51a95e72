"""SCD Type 2 history: one row per version of a key, valid from one change timestamp to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lead

from forgeboard.operators.frames import all_not_null, union_all
from forgeboard.operators.newest import (
    greatest_per_key,
    pair_incoming_with_stored,
    unpack_struct,
)

_VERSION_COLUMNS = ("scd_id", "scd_updated_at", "valid_from", "valid_to")


def version_changes(
    history: DataFrame | None,
    snapshot: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return the versions that applying ``snapshot`` to ``history`` opens or closes.

    ``order`` starts with the change timestamp. A new version requires a timestamp strictly later
    than that of the key's latest version. Keys missing from ``snapshot`` stay open, and rows with
    a null key or timestamp are ignored. Closed versions keep all their columns, including those
    missing from ``snapshot``.
    """
    time, open_versions = order[0], None
    if history is not None:
        open_versions = history.where("valid_to IS NULL").drop(*_VERSION_COLUMNS)
        snapshot = union_all([snapshot, open_versions.limit(0)])
    changes = (
        pair_incoming_with_stored(
            snapshot.where(all_not_null([time])), open_versions, keys, order
        )
        .where(f"held IS NULL OR offered.{time} > held.{time}")
        .selectExpr(
            *keys,
            f"stack(2, held, offered.{time}, offered, NULL) AS (version, valid_to)",
        )
        .where("version IS NOT NULL")
        .selectExpr(*unpack_struct("version", snapshot.columns, keys), "valid_to")
    )
    return _with_scd_columns(changes, keys, time)


def replay_history(
    df: DataFrame, keys: Sequence[str], time: str, run_col: str
) -> DataFrame:
    """Rebuild the history in a single pass, as if applying one snapshot per ``run_col`` value.

    Rows are first deduplicated to one per key and run, which bounds each window partition.
    """
    run_window = Window.partitionBy(*keys).orderBy(run_col)
    prior_runs_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    versions = (
        greatest_per_key(df.where(all_not_null([time])), [*keys, run_col], [time])
        .withColumn("standing_since", F.max(time).over(prior_runs_window))
        .where(f"standing_since IS NULL OR {time} > standing_since")
        .withColumn("valid_to", lead(time).over(run_window))
        .drop("standing_since")
    )
    return _with_scd_columns(versions, keys, time)


def _with_scd_columns(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    key_digests = " || ".join(f"md5(string({name}))" for name in keys)
    return df.selectExpr(
        "* EXCEPT (valid_to)",
        f"md5({key_digests} || string({time})) AS scd_id",
        f"{time} AS scd_updated_at",
        f"{time} AS valid_from",
        "valid_to",
    )
