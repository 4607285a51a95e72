"""Compute exact global row numbers, ntiles and ranks without shuffling all rows to one task.

An unpartitioned window gives the same results, but sorts every row in a single partition.
Each group in ``groups`` is ranked separately; they must have low cardinality, such as run dates.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, desc, expr, posexplode

from forgeboard.operators.joins import join_spread
from forgeboard.runtime.scratch import checkpoint


def with_position(
    df: DataFrame, order: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` in ascending ``order`` and the group's row count as ``total``.

    Rows are range-partitioned, sorted and numbered per partition, then offset by the row count of
    the preceding partitions. End ``order`` with a unique column so that ties don't cause skew.
    """
    # Range bounds are sampled, so checkpoint to pin the partitions before counting their rows.
    ordered = checkpoint(
        df.repartitionByRange(*groups, *order)
        .sortWithinPartitions(*groups, *order)
        .selectExpr(
            "*",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS serial",
        )
    )
    group_window = Window.partitionBy(*groups)
    # The offsets are small: at most one row per shuffle partition plus one per group.
    offsets = (
        ordered.groupBy(*groups, "part")
        .agg(expr("count(*) AS size"), expr("max(serial) AS last_serial"))
        .withColumns(
            {
                "last_position": F.sum("size").over(group_window.orderBy("part")),
                "total": F.sum("size").over(group_window),
            }
        )
    )
    return ordered.join(broadcast(offsets), [*groups, "part"]).selectExpr(
        *df.columns, "last_position - (last_serial - serial) AS position", "total"
    )


def ntile_from_position(position: str, total: str, n_buckets: int) -> Column:
    """Compute ``ntile`` from a row number. Bucket sizes differ by at most one, larger first."""
    base_size = f"({total} div {n_buckets})"
    remainder = f"({total} % {n_buckets})"
    return expr(f"""1 + if({position} <= {remainder} * ({base_size} + 1),
                   ({position} - 1) div ({base_size} + 1),
                   ({position} - 1 - {remainder}) div {base_size})""")


def ntiles(
    df: DataFrame,
    key: str,
    measures: dict[str, Column],
    n_buckets: int,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return each key's ascending ntile for every numeric measure, breaking ties by ``key``."""
    agg_exprs = [
        f"max(if(measure = {i}, bucket, 0)) AS {name}"
        for i, name in enumerate(measures)
    ]
    bucketed = _assign_buckets(df, key, measures.values(), n_buckets, groups)
    return bucketed.groupBy(*groups, key).agg(*map(expr, agg_exprs))


def ntile_ranges(
    df: DataFrame, key: str, measures: Iterable[Column], n_buckets: int
) -> DataFrame:
    """Return the ``bucket`` per ``key`` and ``measure`` index, with the bucket range of its ties.

    ``lowest`` and ``highest`` are the first and last buckets containing a row with the same value.
    """
    bucketed = _assign_buckets(df, key, measures, n_buckets)
    tie_keys = ["measure", "value"]
    bounds = F.min("bucket").alias("lowest"), F.max("bucket").alias("highest")
    ranges = join_spread(
        bucketed, bucketed.groupBy(*tie_keys).agg(*bounds), tie_keys, match_nulls=True
    )
    return ranges.select(key, "measure", "bucket", "lowest", "highest")


def with_rank(
    df: DataFrame, score_col: str, output_col: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add the rank by descending ``score_col`` as ``output_col``. Ties leave gaps, as in SQL RANK.

    Ranks are computed from a histogram, so ``score_col`` must have a small, known range.
    """
    # The window and the broadcast hold one row per distinct score, not one per input row.
    score_window = Window.partitionBy(*groups).orderBy(desc(score_col))
    ranks = (
        df.groupBy(*groups, score_col)
        .count()
        .select(
            *groups,
            score_col,
            (F.sum("count").over(score_window) - expr("count - 1")).alias(output_col),
        )
    )
    return df.join(broadcast(ranks), [*groups, score_col], "left")


def _assign_buckets(
    df: DataFrame,
    key: str,
    measures: Iterable[Column],
    n_buckets: int,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Assign ntile buckets, unpivoting the measures so that they share a single sort."""
    values = array(*[measure.cast("double") for measure in measures])
    unpivoted = df.select(*groups, key, posexplode(values).alias("measure", "value"))
    numbered = with_position(unpivoted, ["value", key], [*groups, "measure"])
    return numbered.withColumn(
        "bucket", ntile_from_position("position", "total", n_buckets)
    )
