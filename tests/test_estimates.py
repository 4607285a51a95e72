"""Tests that approximate queries match the exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from forgeboard.models import sql as models
from forgeboard.reports import queries
from tests.support import collect_sorted, fetch_sql_rows


@pytest.fixture(params=["large_sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT period, count(*), count(DISTINCT nullif(author_login, 'Unknown')),
               count(DISTINCT repo_full_name)
        FROM (SELECT *, unnest([strftime(author_date, '%Y-%m'), strftime(author_date, '%Y'), 'all'])
                        AS period
              FROM raw_commits WHERE sha IS NOT NULL AND author_date IS NOT NULL)
        GROUP BY period ORDER BY period"""
    estimates = collect_sorted(queries.approx_active_contributors(spark, data_dir))
    for estimate, expected in zip(
        estimates, fetch_sql_rows(exact_sql, data_dir), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, data_dir):
    exact_sql = f"""
        SELECT kind, date_trunc('month', created_at)::DATE, list_sort(list(time_to_close_hours))
        FROM (SELECT 'issue' AS kind, * FROM ({models.STG_ISSUES})
              UNION ALL BY NAME
              SELECT 'pull_request' AS kind, * FROM ({models.STG_PULL_REQUESTS}))
        WHERE time_to_close_hours IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    estimates = collect_sorted(queries.approx_close_time_quantiles(spark, data_dir))
    for estimate, (kind, month, hours) in zip(
        estimates, fetch_sql_rows(exact_sql, data_dir), strict=True
    ):
        assert estimate[:3] == (kind, month, len(hours))
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:], strict=True):
            assert value in hours
            assert bisect_left(hours, value) <= (quantile + 0.005) * len(hours)
            assert bisect_right(hours, value) >= (quantile - 0.005) * len(hours)


def test_approx_deciles_match_percentile_rank(spark, data_dir):
    exact_sql = f"""
        SELECT repo_id, commits_30d, prs_merged_30d, unique_committers_30d,
               ifnull(-round(avg_pr_close_hours_30d, 6), 'infinity')
        FROM ({models.REPO_METRICS}) ORDER BY repo_id"""
    metrics = fetch_sql_rows(exact_sql, data_dir)
    scores = collect_sorted(queries.approx_score_deciles(spark, data_dir))
    assert [row[0] for row in scores] == [row[0] for row in metrics]
    assert all(
        row[5] == pytest.approx((sum(row[1:5]) - 4) * 100 / 36) for row in scores
    )

    tolerance = 0.01 + 1 / len(metrics)
    for col_idx in range(1, 5):
        pairs = sorted(
            (metric[col_idx], score[col_idx]) for metric, score in zip(metrics, scores)
        )
        values, deciles = zip(*pairs)
        assert list(deciles) == sorted(deciles)
        assert len(set(pairs)) == len(set(values))
        for value, decile in pairs:
            pct_rank = bisect_left(values, value) / len(values)
            assert (
                10 * (pct_rank - tolerance)
                < decile
                <= min(10 * (pct_rank + tolerance) + 1, 10)
            )


def test_heavy_hitters_are_exactly_the_keys_in_at_least_one_percent_of_rows(
    spark, data_dir
):
    columns = ("repo_full_name", "author_login", "committer_login")
    rows = fetch_sql_rows(
        f"SELECT {', '.join(columns)} FROM raw_commits WHERE sha IS NOT NULL", data_dir
    )
    counts = Counter(
        pair for row in rows for pair in zip(columns, row) if pair[1] is not None
    )
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if 100 * count >= len(rows)
    )
    assert expected
    assert collect_sorted(queries.approx_busiest_keys(spark, data_dir)) == expected
