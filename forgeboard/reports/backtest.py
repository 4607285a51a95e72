"""Backtest of how well historical scores predict subsequent commit activity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, explode, expr

from forgeboard.functions.calendar import date_array
from forgeboard.models.scoring import CRITERIA, score_and_rank
from forgeboard.operators.frames import create_local_df
from forgeboard.operators.joins import join_spread
from forgeboard.operators.ranking import with_position
from forgeboard.reports.leaderboards import metrics_by_run
from forgeboard.runtime.scratch import stash
from forgeboard.sources.exports import Exports, export_dates

# The global score and its components, plus unscored metrics as baselines.
MEASURES = (
    *(f"score_{name}" for name in ("global", *CRITERIA)),
    *("stars_count", "pr_merge_ratio", "issue_resolution_ratio"),
)

_SCORED = ["run_date", "repo_id"]
_TRIAL = ["run_date", "measure"]


def backtest(exports: Exports, horizon_days: int = 30) -> DataFrame:
    """Compute each measure's Spearman correlation with commits over the next ``horizon_days``.

    Every repository export with a complete horizon is scored using only the rows available as of
    its export date.
    """
    snapshot_dates = export_dates(exports.repositories)
    run_dates = [
        day
        for day in snapshot_dates
        if day + timedelta(horizon_days) <= snapshot_dates[-1]
    ]
    metrics = metrics_by_run(exports, date_array(run_dates))
    outcomes = (
        exports.commits.withColumn("run_date", explode(date_array(run_dates)))
        .where(f"datediff(date(committer_date), run_date) BETWEEN 1 AND {horizon_days}")
        .groupBy("run_date", expr("repo_full_name AS repo_id"))
        .agg(count_distinct("sha").alias("outcome"))
    )
    stack_args = ", ".join(f"'{name}', round(double({name}), 6)" for name in MEASURES)
    unpivot_expr = f"stack({len(MEASURES)}, {stack_args}) AS (measure, value)"
    observations = stash(
        metrics.join(score_and_rank(metrics, groups=["run_date"]), _SCORED)
        .join(outcomes, _SCORED, "left")
        .selectExpr(*_SCORED, "double(zeroifnull(outcome)) AS outcome", unpivot_expr)
        .where("value IS NOT NULL")
    )
    trials = [(day, name) for day in run_dates for name in MEASURES]
    trials_df = create_local_df(
        metrics.sparkSession, "run_date date, measure string", trials
    )
    return trials_df.join(_rank_correlations(observations), _TRIAL, "left").fillna(
        0, ["repo_count"]
    )


def _rank_correlations(observations: DataFrame) -> DataFrame:
    """Compute the Spearman correlation for each run date and measure.

    All values and outcomes are ranked in one range-partitioned sort. Ties get their average rank.
    """
    unpivot_expr = "posexplode(array(value, outcome)) AS (side, x)"
    long_df = observations.selectExpr(*_TRIAL, "repo_id", unpivot_expr)
    positions = with_position(long_df, ["x", "repo_id"], [*_TRIAL, "side"])
    tie_keys = [*_TRIAL, "side", "x"]
    ranks = positions.groupBy(*tie_keys).agg(
        expr("(min(position) + max(position)) / 2 AS rank")
    )
    correlation = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    return (
        join_spread(positions, ranks, tie_keys)
        .groupBy(*_TRIAL, "repo_id")
        .agg(expr("min_by(rank, side) AS a"), expr("max_by(rank, side) AS b"))
        .groupBy(*_TRIAL)
        .agg(
            count("*").alias("repo_count"),
            expr(f"round({correlation}, 9) AS correlation"),
        )
    )
