"""Skew-resistant joins that stay parallel when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, pmod

from forgeboard.operators.frames import quoted
from forgeboard.operators.key_filter import KeyBloomFilter
from forgeboard.runtime.session import (
    broadcast_limit,
    estimated_bytes,
    shuffle_partitions,
)

# Per-row overhead that Spark adds in its own size estimates.
_BYTES_PER_ROW = 8
# Safety factor: trust a size estimate only if the data would still fit at this multiple of it.
_ESTIMATE_MARGIN = 32

# Salt only this many of the most frequent keys. Any other key holds under 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_MAX_SALTS = 10_000
_ROWS_PER_SALT = 50_000


def join_spread(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: str = "true",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle. A lookup just grouped by the join key doesn't: Spark reuses its partitioning and
    sends the hot key to one task. Also joining on a hash of the key prevents that reuse and
    provides a numeric sort key. Spark's size check still decides whether to broadcast the lookup.

    Apart from the keys, the two sides must not share a column name. Don't chain two such joins on
    the same keys: the second would reuse the first's partitioning, which prevents skew splitting.
    """
    left_keys = [quoted(name) for name in keys]
    right_keys = [f"_lookup_key_{i}" for i in range(len(keys))]
    value_cols = [quoted(name) for name in lookup.columns if name not in keys]
    lookup = lookup.selectExpr(
        *[f"{key} AS {alias}" for key, alias in zip(left_keys, right_keys)], *value_cols
    )
    predicates = [
        f"xxhash64({', '.join(left_keys)}) = xxhash64({', '.join(right_keys)})",
        *[
            f"{key} {'<=>' if match_nulls else '='} {alias}"
            for key, alias in zip(left_keys, right_keys)
        ],
        f"({condition})",
    ]
    return rows.join(lookup, expr(" AND ".join(predicates)), how).drop(*right_keys)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: str = "true",
    rows_per_salt: int = _ROWS_PER_SALT,
) -> DataFrame:
    """Run ``join_spread`` with salted keys, for raw rows that may contain many duplicates.

    Duplicates compress so well that AQE, which measures skew in bytes, misses them. Hot keys are
    found by row count instead; their rows are spread across salts and their lookup rows replicated.
    """
    num_salts = expr(
        f"int(least(ceil(count / {rows_per_salt}), {_MAX_SALTS})) AS _salts"
    )
    hot_key_counts = rows.groupBy(*keys).count().where(f"count > {rows_per_salt}")
    hot_keys = (
        hot_key_counts.orderBy(desc("count"), *keys)
        .limit(_MAX_HOT_KEYS)
        .select(*keys, num_salts)
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined = join_spread(df, broadcast(hot_keys), keys, "left", match_nulls=True)
        return joined.withColumn("_salt", expr(salt_sql)).drop("_salts")

    # A retried task reads the same partition, so it assigns the same salts.
    salted = add_salt(rows, "spark_partition_id() % coalesce(_salts, 1)")
    replicated = add_salt(lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return join_spread(
        salted, replicated, [*keys, "_salt"], how, condition=condition
    ).drop("_salt")


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Hint a broadcast join if the lookup fits the session's threshold, else a sort-merge join."""
    return lookup.hint("broadcast" if fits_broadcast(lookup) else "merge")


def is_evenly_distributed(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether shuffling by ``keys`` would produce no heavily skewed partition."""
    num_partitions = shuffle_partitions(rows.sparkSession)
    partition_counts = rows.groupBy(
        pmod(F.hash(*map(quoted, keys)), num_partitions)
    ).count()
    sizes = [size for _, size in partition_counts.collect()]
    return max(sizes, default=0) <= max(_ROWS_PER_SALT, 2 * sum(sizes) / num_partitions)


def anti_join_known_keys(
    batch: DataFrame,
    known_keys: DataFrame,
    keys: Sequence[str],
    *,
    grouped: bool = False,
) -> DataFrame:
    """Return the rows of ``batch`` whose key isn't in ``known_keys``.

    ``known_keys`` must hold only keys from the batch, so the batch size bounds it and determines
    whether it is broadcast. Set ``grouped`` for a batch that passes ``is_evenly_distributed`` to
    shuffle it by its keys alone and preserve that partitioning.
    """
    known_keys = known_keys.select(*keys).distinct()
    if grouped:
        new_rows = batch.join(known_keys.hint("merge"), list(keys), "left_anti")
        return new_rows.select(*map(quoted, batch.columns))
    if fits_broadcast(batch.select(*keys)):
        return join_spread(batch, broadcast(known_keys), keys, "left_anti")
    return join_salted(batch, known_keys, keys, "left_anti")


def anti_join_mostly_new(
    batch: DataFrame, known_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join like ``anti_join_known_keys``, optimized for a batch of mostly new keys.

    ``known_keys`` is read several times. If it is too large to broadcast, only the rows that pass
    its Bloom filter are shuffled.
    """
    known_keys = known_keys.select(*map(quoted, keys))
    if fits_broadcast(known_keys):
        return join_spread(batch, broadcast(known_keys), keys, "left_anti")
    if not (bloom := KeyBloomFilter.of(known_keys, keys)):
        return anti_join_known_keys(batch, known_keys, keys)
    return bloom.failing(batch).unionByName(
        anti_join_known_keys(bloom.passing(batch), known_keys, keys)
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits within the session's broadcast threshold.

    The size is measured unless Spark's estimate is far below the threshold. That estimate can be
    too high or too low: it ignores filters and is based on compressed file sizes.
    """
    threshold = broadcast_limit(rows.sparkSession)
    if threshold <= 0:
        return False
    if estimated_bytes(rows) * _ESTIMATE_MARGIN <= threshold:
        return True
    concat_sql = f"concat_ws('', {', '.join(map(quoted, rows.columns))})"
    size_df = rows.selectExpr(
        f"coalesce(sum(octet_length({concat_sql}) + {_BYTES_PER_ROW}), 0)"
    )
    return size_df.first()[0] <= threshold
