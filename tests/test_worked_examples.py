"""Test registered queries on a small synthetic dataset against hand-calculated results."""

from datetime import date

import pytest

from forgeboard.registry import discover_queries
from forgeboard.schemas import COMMITS, ISSUES, PULL_REQUESTS, REPOSITORIES
from tests.awkward_data import write_dataset
from tests.support import assert_same_rows, at, records

JAN = date(2024, 1, 31)
FEB = date(2024, 2, 29)
MAR = date(2024, 3, 31)

INPUT_TABLES = {
    REPOSITORIES: records(
        "export_date full_name owner_login language stargazers_count archived updated_at",
        (JAN, "a/one", "a", "Go", 1, False, "01-20"),
        (JAN, "a/two", "a", "Go", 2, False, "01-10"),
        (FEB, "a/one", "a", "Go", 5, False, "02-20"),
        (FEB, "a/two", "a", "Go", 3, False, "01-10"),
        (FEB, "b/own", "b", None, None, False, "02-01"),
        (MAR, "a/one", "a", "C", 4, False, "02-05"),
        (MAR, "b/own", "b", None, None, False, "02-01"),
    ),
    COMMITS: records(
        "export_date sha repo_full_name author_login committer_login author_date committer_date",
        (JAN, "forked", "a/one", "ann", "ann", "2023-12-30", "2023-12-30"),
        (JAN, None, "a/one", "ann", "ann", "01-15", "01-15"),
        (MAR, "forked", "a/two", "ann", "ann", "2023-12-30", "2023-12-30"),
        (MAR, "recent", "a/one", "bob", "bob", "03-10", "03-10"),
        (MAR, "recent", "a/one", "bob", "bob", "03-10", "03-10"),
        (MAR, "alone", "b/own", "cyd", "cyd", "03-11", "03-11"),
        (MAR, "undated", "b/own", "cyd", "cyd", None, None),
    ),
    PULL_REQUESTS: records(
        "export_date repo_full_name pr_number created_at updated_at closed_at merged_at",
        (JAN, "a/one", 1, "01-05", "01-05", None, None),
        (FEB, "a/one", 1, "01-05", "02-03", "02-03", "02-03"),
        (FEB, "a/two", 1, "02-04", "02-04", None, None),
        (FEB, None, 2, "02-04", "01-01", None, None),
    ),
    ISSUES: records(
        "export_date repo_full_name issue_number is_pull_request comments created_at updated_at"
        " closed_at",
        (JAN, "a/one", 2, False, 0, "01-06", "01-06", None),
        (FEB, "a/one", 2, False, 1, "01-06", "02-06", "02-06"),
        (MAR, "a/one", 2, False, 2, "01-06", "03-06", None),
        (MAR, "a/one", 1, True, 7, "01-05", "02-04", None),
    ),
}

# Zero-based deciles for commits, merges, committers and response time, with ties broken by name:
# a/one 2, 0, 1, 0; a/two 0, 1, 0, 1; b/own 1, 2, 2, 2. Each decile adds 100 / 36 to the score.
POINT = 100 / 36

EXPECTED_ROWS = {
    "owner_scorecard": [
        ("a", 2, 8, 2, 1 / 3, 2.5 * POINT, 2, "a/one"),
        ("b", 1, 0, 1, 0.0, 7 * POINT, 1, "b/own"),
    ],
    "leaderboard_by_language": [
        ("Go", 1, "a/one", 3 * POINT, 2, 2),
        ("Go", 2, "a/two", 2 * POINT, 3, 2),
        ("Unknown", 1, "b/own", 7 * POINT, 1, 1),
    ],
    "score_tie_ranges": [
        ("a/one", 3 * POINT, 3 * POINT, 8 * POINT),
        ("a/two", 2 * POINT, 0.0, 4 * POINT),
        ("b/own", 7 * POINT, 2 * POINT, 7 * POINT),
    ],
    "activity_rollup": [
        ("quarter", "Go", 2023, 4, 2, 0, 0, 0, 0, 2),
        ("quarter", "Go", 2024, 1, 2, 3, 1, 3, 1, 2),
        ("quarter", "Unknown", 2024, 1, 1, 0, 0, 0, 0, 1),
        ("year", "Go", 2023, None, 2, 0, 0, 0, 0, 2),
        ("year", "Go", 2024, None, 2, 3, 1, 3, 1, 2),
        ("year", "Unknown", 2024, None, 1, 0, 0, 0, 0, 1),
        ("language", "Go", None, None, 4, 3, 1, 3, 1, 2),
        ("language", "Unknown", None, None, 1, 0, 0, 0, 0, 1),
        ("total", None, None, None, 5, 3, 1, 3, 1, 3),
    ],
    "reconcile_layers": [
        ("raw_commits", 7, 1, 0, 6, 1, 0, 5),
        ("raw_pull_requests", 4, 0, 0, 4, 0, 1, 3),
        ("raw_issues", 4, 0, 1, 3, 0, 0, 3),
    ],
    "audit_lost_updates": [("pull_request", "a/one", 1, JAN, FEB, at("02-03"))],
    "export_differences": [
        (JAN, 2, 0, 0, 0, 0),
        (FEB, 1, 0, 1, 0, 1),
        (MAR, 0, 1, 0, 1, 1),
    ],
    "fork_families": [("a/one", "a/one", 2, 1, 1), ("a/two", "a/one", 2, 1, 1)],
    "repository_ecosystems": [
        ("a/one", "a/one", 2, 2),
        ("a/two", "a/one", 2, 2),
        ("b/own", "b/own", 1, 1),
    ],
    "stream_issue_transitions": [
        ("a/one", 2, JAN, at("01-06"), False, "first_seen"),
        ("a/one", 2, FEB, at("02-06"), True, "closed"),
        ("a/one", 2, MAR, at("03-06"), False, "reopened"),
    ],
    "stream_quality_monitor": [
        ("raw_commits", JAN, 2, 1, 1, 0, None, 0),
        ("raw_commits", MAR, 5, 0, 3, 2, at("01-15"), 1),
        ("raw_pull_requests", JAN, 1, 0, 1, 0, None, 0),
        ("raw_pull_requests", FEB, 3, 1, 1, 1, at("01-05"), 1),
        ("raw_issues", JAN, 1, 0, 1, 0, None, 0),
        ("raw_issues", FEB, 1, 0, 0, 1, at("01-06"), 0),
        ("raw_issues", MAR, 2, 0, 1, 1, at("02-06"), 1),
    ],
    "stream_repository_history": [
        ("a/one", at("01-20"), at("02-05"), "Go", None, None, 1, False, JAN),
        ("a/one", at("02-05"), at("02-20"), "C", None, None, 4, False, MAR),
        ("a/one", at("02-20"), None, "Go", None, None, 5, False, FEB),
        ("a/two", at("01-10"), None, "Go", None, None, 2, False, JAN),
        ("b/own", at("02-01"), None, None, None, None, None, False, FEB),
    ],
    "stream_pr_comments": [("a/one", 1, at("02-03"), True, 7)],
}


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    data_dir = write_dataset(tmp_path_factory.mktemp("history"), INPUT_TABLES, [])
    return lambda name: discover_queries()[name](spark, data_dir)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(result_of, name):
    assert_same_rows(
        [tuple(row) for row in result_of(name).collect()], EXPECTED_ROWS[name]
    )


def test_profile_reports_column_statistics_per_export(result_of):
    profile_df = result_of("profile_bronze").where("column_name = 'stargazers_count'")
    assert sorted(
        map(tuple, profile_df.drop("table_name", "column_name").collect())
    ) == [
        (JAN, 2, 0, 2, "1", "2", "1", 1, None),
        (FEB, 3, 1, 2, "3", "5", "3", 1, 1 / 3),
        (MAR, 2, 1, 1, "4", "4", "4", 1, 1 / 2 - 1 / 3),
    ]


def test_backtest_correlation_is_positive_for_stars_and_negative_for_score(result_of):
    backtest_df = result_of("score_backtest").where(
        "measure IN ('score_global', 'stars_count')"
    )
    assert sorted(map(tuple, backtest_df.collect())) == [
        (JAN, "score_global", 1, None),
        (JAN, "stars_count", 1, None),
        (FEB, "score_global", 2, -1.0),
        (FEB, "stars_count", 2, 1.0),
    ]
