"""Test the data models against hand-computed results for a small dataset."""

from datetime import date

import pytest

from forgeboard.models import gold, scoring, silver
from forgeboard.models.lineage import Models
from forgeboard.quality.suite import run_suite
from forgeboard.schemas import COMMITS
from tests.support import (
    at,
    to_multiset,
    make_exports,
    collect_sorted,
    make_raw_df,
    records,
)

AS_OF = date(2024, 3, 31)

REPOSITORIES = records(
    "full_name archived created_at",
    ("a/one", False, "01-01"),
    ("b/two", False, "01-01"),
    ("c/three", False, "01-01"),
    ("d/old", True, "01-01"),
    ("e/idle", False, "01-01"),
    ("f/null", None, "01-01"),
)
COMMIT_ROWS = records(
    "sha repo_full_name author_login committer_login author_date committer_date",
    ("c1", "a/one", "ann", "ann", "03-01 10:00", "03-01 10:00"),
    ("c2", "a/one", "ann", "bob", "03-01 11:00", "03-01 11:00"),
    ("c3", "a/one", None, "ann", "03-02 23:30", "03-03 00:10"),
    ("c4", "b/two", "bob", None, "03-03 09:00", "03-03 09:00"),
    ("c5", "c/three", "cy", "cy", "02-29 12:00", "02-29 12:00"),
    ("c6", "d/old", "ann", "ann", "03-10 08:00", "03-10 08:00"),
    (None, "a/one", "ann", "ann", "03-10 09:00", "03-10 09:00"),
)
PULL_REQUESTS = records(
    "repo_full_name pr_number user_login created_at closed_at merged_at draft",
    ("a/one", 1, "ann", "03-01 10:59", "03-01 11:01", "03-01 11:01", False),
    ("a/one", 2, "bob", "03-01 12:00", "03-01 15:00", None, True),
    ("a/one", 3, None, "03-02 00:00", "03-02 10:00", "03-02 08:00", None),
    ("b/two", 1, "bob", "03-03 09:00", "03-03 09:00", None, False),
)
ISSUES = records(
    "repo_full_name issue_number created_at closed_at is_pull_request",
    ("a/one", 10, "03-01 08:00", "03-10 08:00", False),
    ("b/two", 10, "03-03 10:00", None, False),
    ("a/one", 1, "03-01 10:59", "03-01 11:01", True),
    ("c/three", 11, "03-03 10:00", None, None),
)


@pytest.fixture(scope="module")
def models(spark):
    bronze = make_exports(
        spark,
        repositories=REPOSITORIES,
        commits=COMMIT_ROWS,
        pull_requests=PULL_REQUESTS,
        issues=ISSUES,
    )
    return Models(bronze, AS_OF)


@pytest.mark.parametrize("model", ["stg_repositories", "dim_repository"])
def test_excludes_repositories_with_true_or_null_archived_flag(models, model):
    assert collect_sorted(
        models.read(model), "repo_id", "description", "language", "repo_age_days"
    ) == [
        (name, "No description", "Unknown", 90)
        for name in ("a/one", "b/two", "c/three", "e/idle")
    ]


def test_stg_commits_fills_author_and_derives_sunday_based_weekday_and_hour(models):
    columns = ("commit_sha", "author_login", "day_of_week", "hour_of_day")
    assert collect_sorted(models.stg_commits, *columns) == [
        ("c1", "ann", 5, 10),
        ("c2", "ann", 5, 11),
        ("c3", "Unknown", 6, 23),
        ("c4", "bob", 0, 9),
        ("c5", "cy", 4, 12),
        ("c6", "ann", 0, 8),
    ]


def test_commit_messages_are_truncated_by_code_points(spark):
    raw_df = make_raw_df(spark, COMMITS, [{"sha": "c", "message": "😀é\n" * 100}])
    assert silver.stg_commits(raw_df).first().message == ("😀é\n" * 100)[:200]


def test_pr_close_time_counts_hour_boundaries_and_prefers_merged_at(models):
    columns = ("repo_id", "pr_number", "is_merged", "is_draft", "time_to_close_hours")
    assert collect_sorted(models.stg_pull_requests, *columns) == [
        ("a/one", 1, True, False, 1),
        ("a/one", 2, False, True, 3),
        ("a/one", 3, True, False, 8),
        ("b/two", 1, False, False, 0),
    ]


def test_stg_issues_excludes_true_or_null_pull_request_flag(models):
    actual = collect_sorted(
        models.stg_issues, "repo_id", "issue_number", "time_to_close_hours"
    )
    assert actual == [("a/one", 10, 216), ("b/two", 10, None)]


def test_dim_contributor_excludes_unknown_authors(models):
    assert collect_sorted(models.dim_contributor) == [
        ("ann", at("03-01 10:00"), 2, 4),
        ("bob", at("03-01 12:00"), 2, 3),
        ("cy", at("02-29 12:00"), 1, 1),
    ]


def test_dim_date_spans_five_years_ending_on_leap_day(spark):
    days = collect_sorted(gold.dim_date(spark, date(2024, 2, 29)))
    assert (len(days), days[0][1], days[-1][1]) == (
        1828,
        date(2019, 2, 28),
        date(2024, 2, 29),
    )
    assert (
        20210103,
        date(2021, 1, 3),
        2021,
        1,
        53,
        3,
        0,
        "Sunday",
        "January",
        True,
        1,
    ) in days


def test_fact_table_has_one_row_per_repository_and_active_day(models):
    assert collect_sorted(models.fact_repo_activity.drop("activity_date")) == [
        ("a/one", 20240301, 2, 2, 2, 1, 2.0, 1, 0, 216.0),
        ("a/one", 20240302, 0, 0, 1, 1, 10.0, 0, 0, None),
        ("a/one", 20240303, 1, 1, 0, 0, None, 0, 0, None),
        ("a/one", 20240310, 0, 0, 0, 0, None, 0, 1, None),
        ("b/two", 20240303, 1, 0, 1, 0, 0.0, 1, 0, None),
        ("c/three", 20240229, 1, 1, 0, 0, None, 0, 0, None),
        ("d/old", 20240310, 1, 1, 0, 0, None, 0, 0, None),
    ]


def test_preaggregated_events_with_retractions_match_fact_table(models):
    events = models.events
    deltas = gold.preaggregate_events(events.union(events)).unionByName(
        gold.negate_events(events)
    )
    assert to_multiset(gold.daily_activity(deltas)) == to_multiset(
        models.fact_repo_activity
    )


@pytest.mark.parametrize(
    "as_of", [date(2024, 3, 30), AS_OF, date(2024, 4, 1), date(2025, 1, 1)]
)
def test_recent_activity_from_events_matches_fact_table(models, as_of):
    expected = scoring.recent_activity(models.fact_repo_activity, as_of)
    assert to_multiset(
        scoring.recent_activity_from_events(models.events, as_of)
    ) == to_multiset(expected)


def test_missing_reaction_time_ranks_fastest_by_default(models):
    scores = models.scoring_repositories
    decile_cols = [f"rank_{name}" for name in scoring.CRITERIA]
    assert collect_sorted(
        scores, "repo_rank", "repo_id", *scoring.SCORED_METRICS, *decile_cols
    ) == [
        (1, "a/one", 3, 2, 3, 6.0, 3, 3, 3, 1),
        (2, "c/three", 0, 0, 0, None, 1, 2, 2, 3),
        (3, "b/two", 1, 0, 0, 0.0, 2, 1, 1, 2),
    ]
    ranked = collect_sorted(
        scores, "repo_rank", "score_global", "pr_merge_ratio", "issue_resolution_ratio"
    )
    assert ranked[0] == pytest.approx((1, 100 / 6, 2 / 3, 1.0))


def test_missing_reaction_time_ranks_slowest_when_configured(models):
    config = scoring.ScoringConfig(
        buckets=3, weights=(0, 0, 0, 2), missing_reaction_worst=True
    )
    scores = scoring.score_and_rank(models.repo_metrics, config)
    assert collect_sorted(scores, "repo_rank", "repo_id", "score_global") == [
        (1, "b/two", 100.0),
        (2, "a/one", 50.0),
        (3, "c/three", 0.0),
    ]


@pytest.mark.parametrize(
    "rule",
    [
        {"buckets": 1},
        {"buckets": 10**6},
        {"weights": (1, 1, 1)},
        {"weights": (0, 0, 0, 0)},
        {"weights": (2, 1, 1, -1)},
        {"weights": (0.25, 0.25, 0.25, 0.25)},
    ],
)
def test_rejects_invalid_scoring_config(rule):
    with pytest.raises(ValueError):
        scoring.ScoringConfig(**rule)


def test_quality_suite_reports_expected_failures(spark, models):
    results = run_suite(spark, models.read).collect()
    assert len(results) == 27
    assert {
        result.test_name: result.failures for result in results if not result.passed
    } == {
        "not_null:raw_commits.sha": 1,
        "unique:stg_pull_requests.pr_number": 1,
        "unique:stg_issues.issue_number": 1,
        "check_chronology": 1,
    }
