"""Forecast repository activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from forgeboard.learning.fitting import classify, regress
from forgeboard.reports.activity import applied_commits

# Number of monthly lags used to build the forecast features.
_LOOKBACK_MONTHS = 12


def dormancy_probability(commits: DataFrame, cutoff: date) -> DataFrame:
    """Predict next-quarter dormancy for repositories active in the quarter before ``cutoff``.

    Each earlier active quarter is a training example, labelled by whether the next had no commits.
    ``went_dormant`` is the actual outcome. ``cutoff`` must be the first day of a month.
    """
    # Quarter 0 starts at the cutoff; earlier quarters have higher indexes.
    quarterly = (
        _with_month_lag(commits, cutoff)
        .where("months_back > -3")
        .groupBy("repo_id", expr("(months_back + 2) div 3 AS quarter"))
        .agg(
            expr("count(*) AS commits"),
            expr("count(DISTINCT activity_date) AS days"),
            expr("max(activity_date) AS last_day"),
        )
    )
    repo_window = Window.partitionBy("repo_id").orderBy("quarter")
    history_window = repo_window.rangeBetween(0, Window.unboundedFollowing)
    examples = (
        quarterly.withColumns(
            {
                "went_dormant": count("*").over(repo_window.rangeBetween(-1, -1)) == 0,
                "days_in_year": F.sum("days").over(repo_window.rangeBetween(0, 3)),
                "active_quarters": count("*").over(history_window),
                "age": F.max("quarter").over(history_window) - expr("quarter - 1"),
                "idle": expr(
                    f"datediff(add_months('{cutoff}', int(3 - 3 * quarter)), last_day)"
                ),
            }
        )
        .where("quarter > 0")
        .withColumn("label", expr("if(quarter > 1, double(went_dormant), NULL)"))
    )
    features = [
        f"ln({name})" for name in ("commits", "days", "days_in_year", "age", "idle")
    ]
    # Expected active days in the trailing idle period, given the quarter's earlier activity rate.
    days_missed = "days * idle / (93 - idle)"
    features += ["idle", "active_quarters / age", days_missed]
    return classify(examples, features).selectExpr(
        "repo_id", "went_dormant", "estimate AS dormancy_probability"
    )


def forecast_commits(commits: DataFrame, month: date) -> DataFrame:
    """Return forecast and actual commit counts per repository for the month starting on ``month``.

    Fits one linear regression of ln(1 + commits) on lag features across all repositories. Each
    month between a repository's first active month and ``month`` is a training example.
    """
    monthly = (
        _with_month_lag(commits, month)
        .where("months_back >= 0")
        .groupBy("repo_id", "months_back")
        .agg(expr("count(DISTINCT commit_sha) AS commits"))
    )
    series = expr(
        "map_from_entries(collect_list(struct(months_back, commits))) AS series"
    )
    lags = ", ".join(
        f"log1p(zeroifnull(series[target + {lag + 1}]))"
        for lag in range(_LOOKBACK_MONTHS)
    )
    examples = (
        monthly.groupBy("repo_id")
        .agg(series, expr("max(months_back) AS oldest"))
        .where("oldest > 0")
        .selectExpr("*", "explode(sequence(0, oldest - 1)) AS target")
        .selectExpr(
            "repo_id",
            "zeroifnull(series[target + 1]) AS previous_commits",
            "zeroifnull(series[target]) AS actual_commits",
            f"array({lags}) AS lags",
            f"least(oldest - target, {_LOOKBACK_MONTHS}) AS age",
            "if(target > 0, log1p(zeroifnull(series[target])), NULL) AS label",
        )
    )

    def rolling_mean(months: int) -> str:
        return f"({' + '.join(f'lags[{lag}]' for lag in range(months))}) / least(age, {months})"

    features = [rolling_mean(months) for months in (1, 2, 3, 6, _LOOKBACK_MONTHS)] + [
        "1 / age"
    ]
    return regress(examples, features).selectExpr(
        "repo_id",
        "previous_commits",
        "actual_commits",
        "expm1(greatest(estimate, 0)) AS predicted_commits",
    )


def _with_month_lag(commits: DataFrame, month: date) -> DataFrame:
    """Return dated commits with ``months_back``, the number of calendar months before ``month``."""
    if month.day != 1:
        raise ValueError(f"{month} is not the first day of a month")
    lag = f"{12 * month.year + month.month} - 12 * year(activity_date) - month(activity_date)"
    return applied_commits(commits).withColumn("months_back", expr(lag))
