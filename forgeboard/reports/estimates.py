"""Approximate aggregates from fixed-size sketches, for when exact results aren't worth a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    lit,
    percentile_approx,
    size,
    stack,
    when,
)

from forgeboard.functions.calendar import month_start
from forgeboard.models.scoring import DEFAULT_SCORING_CONFIG, ScoringConfig
from forgeboard.runtime.scratch import checkpoint
from forgeboard.schemas import UNKNOWN

# 2^14 registers: about 8 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def monthly_sketches(commits: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog sketches of authors and repositories by month authored."""

    def build_sketch(expr: str) -> Column:
        # Values are hashed because a sketch would ignore the empty string.
        return hll_sketch_agg(
            F.expr(f"nvl2({expr}, xxhash64({expr}), NULL)"), _SKETCH_BITS
        )

    return (
        commits.where("author_date IS NOT NULL")
        .groupBy(month_start("author_date").alias("month"))
        .agg(
            F.expr("count(*) AS commit_rows"),
            build_sketch(f"nullif(author_login, '{UNKNOWN}')").alias("author_sketch"),
            build_sketch("repo_id").alias("repo_sketch"),
        )
    )


def active_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors and repositories by month, year and overall from monthly sketches."""
    periods = "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
    return (
        sketches.selectExpr("*", f"explode({periods}) AS period")
        .groupBy("period")
        .agg(
            F.expr("sum(commit_rows) AS commit_rows"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(author_sketch, true)) AS authors"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(repo_sketch, true)) AS repos"),
        )
    )


def close_time_quantiles(
    work_items: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate time-to-close percentiles in hours, by entity type and creation month."""
    fractions = [percent / 100 for percent in percents]
    quantiles = percentile_approx("time_to_close_hours", fractions, _QUANTILE_ACCURACY)
    return (
        work_items.where("time_to_close_hours IS NOT NULL")
        .groupBy("entity_type", month_start("created_at").alias("month"))
        .agg(
            F.expr("count(*) AS closed_rows"),
            *[
                quantiles[i].alias(f"p{percent}_hours")
                for i, percent in enumerate(percents)
            ],
        )
    )


def approximate_scores(
    metrics: DataFrame, config: ScoringConfig = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Score repositories using approximate bucket boundaries.

    This avoids a sort, and equal metrics always get the same score.
    """
    measures = config.measures()
    measures_df = checkpoint(
        metrics.select(
            "repo_id", *[m.cast("double").alias(name) for name, m in measures.items()]
        )
    )
    fractions = [i / config.buckets for i in range(1, config.buckets)]
    boundaries = measures_df.agg(
        *[
            percentile_approx(name, fractions, _QUANTILE_ACCURACY).alias(name)
            for name in measures
        ]
    ).first()

    def assign_bucket(name: str) -> Column:
        bounds = lit(boundaries[name]).cast("array<double>")
        return (
            size(F.filter(bounds, lambda bound: bound < col(name))).cast("bigint") + 1
        )

    return measures_df.withColumns(
        {name: assign_bucket(name) for name in measures}
    ).withColumn("score_global", config.points() * 100.0 / config.max_points)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values that occur in at least ``min_share`` of rows in any of the string ``columns``.

    The first pass uses a few hundred counters per column to find candidates, with no false
    negatives. The second counts only those, so the long tail of rare values is never shuffled.
    """
    candidates = df.freqItems(list(columns), support=min_share / 2).first()
    # Map non-candidate values to null so they are counted as a single group.
    stack_args = []
    for name, values in zip(columns, candidates):
        is_candidate = col(name).isin([value for value in values if value is not None])
        stack_args += [lit(name), when(is_candidate, col(name))]
    return (
        df.select(
            stack(lit(len(columns)), *stack_args).alias("column_name", "key_value")
        )
        .groupBy("column_name", "key_value")
        .count()
        .selectExpr("*", "sum(count) OVER (PARTITION BY column_name) AS all_rows")
        .where(f"key_value IS NOT NULL AND count >= {min_share:f} * all_rows")
        .selectExpr("column_name", "key_value", "count AS estimated_rows")
    )
