"""Test reports against hand-computed results, mostly for boundary conditions."""

from datetime import date, timedelta

import pytest

from forgeboard.models import gold, silver
from forgeboard.operators.history import replay_history
from forgeboard.reports import activity, contributors, leaderboards, lifecycle, versions
from forgeboard.schemas import REPOSITORIES
from tests.support import at, make_exports, collect_sorted, records

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)
MARCH = date(2024, 3, 31)


def commit(time, login="ann", repo="a/one", sha=None, **more):
    row = {"repo_full_name": repo, "author_login": login, "committer_login": login}
    return {
        "sha": sha,
        "author_date": at(time),
        "committer_date": at(time),
        **row,
        **more,
    }


def fill_missing_shas(commits):
    return [
        {**row, "sha": row["sha"] or str(index)} for index, row in enumerate(commits)
    ]


@pytest.fixture
def cleaned(spark):
    return lambda rows: silver.stg_commits(
        make_exports(spark, commits=fill_missing_shas(rows)).commits
    )


@pytest.fixture
def contributions(spark, cleaned):
    empty_pull_requests = silver.stg_pull_requests(make_exports(spark).pull_requests)
    return lambda rows: gold.contributions(cleaned(rows), empty_pull_requests)


def test_trailing_window_spans_31_days_and_counts_distinct_values(cleaned):
    commits = [commit("01-01", sha="again"), commit("01-01", "bob")]
    commits += [commit("01-31", sha="again"), commit("02-01", None)]
    assert collect_sorted(
        activity.trailing_activity(cleaned(commits)).drop("repo_id")
    ) == [
        (date(2024, 1, 1), 2, 2, 2, 1),
        (date(2024, 1, 31), 2, 2, 3, 2),
        (date(2024, 2, 1), 2, 1, 1, 2),
    ]


def test_spike_threshold_is_exclusive(cleaned):
    # Six commits every other day give a daily mean and standard deviation of 3.
    days = [str(date(2024, 1, 1) + timedelta(offset)) for offset in range(0, 30, 2)]
    commits = []
    for repo, last_day_count in (("on", 12), ("over", 13)):
        commits += [
            commit(day, repo=repo) for day in days * 6 + ["01-31"] * last_day_count
        ]
    assert collect_sorted(activity.activity_spikes(cleaned(commits))) == [
        ("over", JANUARY, 13, 3.0, 3.0)
    ]


def test_peak_slot_ties_are_broken_by_earliest_weekday(cleaned):
    saturday = "03-02 08:00"
    sunday = "03-03 22:00"
    monday = "03-04 08:00"
    commits = [commit(time) for time in (saturday, saturday, sunday, sunday, monday)]
    assert collect_sorted(activity.commit_rhythm(cleaned(commits))) == [
        ("a/one", 5, 0.8, 3, 0, 22, 2)
    ]


@pytest.mark.parametrize(
    ("authors", "bus_factor"),
    [("a", 1), ("aabc", 1), ("aabcd", 2), ("aabbccde", 2), ("edcba", 3)],
)
def test_bus_factor_is_fewest_authors_covering_half_of_commits(
    cleaned, authors, bus_factor
):
    report = contributors.commit_concentration(
        cleaned([commit("01-01", login) for login in authors])
    )
    assert collect_sorted(report, "top_author", "bus_factor") == [("a", bus_factor)]


def test_longest_streak_ties_are_broken_by_earliest_start(contributions):
    days = (
        "02-28",
        "02-29 09:00",
        "02-29 18:00",
        "03-01",
        "03-03",
        "03-10",
        "03-11",
        "03-12",
    )
    df = contributions([*map(commit, days), commit("01-01", "bob")])
    assert collect_sorted(contributors.longest_streaks(df)) == [
        ("ann", 7, 3, 3, date(2024, 2, 28), 6),
        ("bob", 1, 1, 1, date(2024, 1, 1), None),
    ]


def test_cohort_retention_counts_members_returning_after_inactive_months(contributions):
    df = contributions(
        [commit("2023-12-31"), commit("2023-12-01", "bob"), commit("02-01")]
    )
    assert collect_sorted(contributors.retention(df)) == [
        (date(2023, 12, 1), 0, 2, 2, 1.0),
        (date(2023, 12, 1), 2, 1, 2, 0.5),
    ]


@pytest.fixture
def issues(spark):
    issue_versions = records(
        "issue_number updated_at created_at closed_at",
        (1, "01-01", "01-01 10:00", "01-01 10:00"),
        (2, "01-01", "01-01 10:59", "01-01 11:01"),
        (3, "01-03", "01-02 00:00", "01-03 00:00"),
        (4, "01-03", "01-01 00:00", "01-03 00:00"),
        (5, "01-03", "01-02 00:00", "01-03 00:00"),
        (5, "01-04", "01-02 00:00", None),
        (6, "01-04", "01-04 00:00", "01-01 00:00"),
    )
    rows = [
        {"repo_full_name": "a/one", "is_pull_request": False, **row}
        for row in issue_versions
    ]
    raw = make_exports(spark, issues=rows)
    pull_requests = lifecycle.current_pull_requests(raw.pull_requests)
    return lifecycle.union_work_items(
        pull_requests, lifecycle.current_issues(raw.issues)
    )


def test_percentiles_use_nearest_rank_without_interpolation(issues):
    assert collect_sorted(lifecycle.close_time_percentiles(issues)) == [
        ("a/one", "issue", 4, 1, 48, 48)
    ]


def test_reopened_issue_remains_in_backlog(issues):
    backlog = lifecycle.open_backlog(issues)
    assert collect_sorted(
        backlog.selectExpr("day(activity_date)", "opened", "closed", "backlog")
    ) == [
        (1, 3, 2, 1),
        (2, 2, 0, 3),
        (3, 0, 2, 1),
    ]


def test_author_is_newcomer_without_strictly_earlier_commit_in_repository(
    spark, cleaned
):
    rows = records(
        "repo_full_name pr_number user_login created_at",
        ("a/one", 1, "ann", "01-01 10:00"),
        ("a/one", 2, "ann", "01-01 10:01"),
        ("b/two", 3, "ann", "01-02"),
    )
    pull_requests = silver.stg_pull_requests(
        make_exports(spark, pull_requests=rows).pull_requests
    )
    flagged = lifecycle.with_newcomer_flag(
        pull_requests, cleaned([commit("01-01 10:00")])
    )
    assert collect_sorted(flagged, "pr_number", "is_newcomer") == [
        (1, True),
        (2, False),
        (3, True),
    ]


@pytest.fixture
def exports(spark):
    """``a/one`` is archived in February and unarchived in March; ``b/two`` has only bot commits."""
    repositories = records(
        "export_date full_name updated_at archived language stargazers_count",
        (JANUARY, "a/one", "01-01", False, None, 10),
        (JANUARY, "b/two", "01-02", False, None, 1),
        (FEBRUARY, "a/one", "02-10", True, "", 12),
        (MARCH, "a/one", "03-10", False, "", 7),
    )
    commits = [
        commit(day, export_date=JANUARY) for day in ("2023-12-31", "01-01", "02-10")
    ]
    commits += [commit("03-20", "tidy[bot]", "b/two", export_date=FEBRUARY)]
    return make_exports(
        spark, repositories=repositories, commits=fill_missing_shas(commits)
    )


@pytest.fixture
def history(exports):
    return replay_history(
        exports.repositories, REPOSITORIES.keys, *REPOSITORIES.recency
    )


def test_change_log_distinguishes_empty_string_from_null(history):
    assert collect_sorted(versions.build_change_log(history).drop("repo_id")) == [
        (at("02-10"), "archived", "false", "true"),
        (at("02-10"), "language", None, ""),
        (at("03-10"), "archived", "true", "false"),
    ]


def test_commit_at_version_boundary_belongs_to_new_version(history, exports):
    version_activity = versions.activity_by_version(
        history, silver.stg_commits(exports.commits)
    )
    assert collect_sorted(
        version_activity.where("repo_id = 'a/one'"), "valid_from", "commits"
    ) == [
        (at("01-01"), 1),
        (at("02-10"), 1),
        (at("03-10"), 0),
    ]


def test_star_growth_requires_baseline_version_and_can_be_negative(history):
    leaders = versions.star_growth_leaders(history, date(2024, 1, 1))
    assert collect_sorted(leaders) == [(1, "a/one", 10, 7, -3)]


def test_repository_reentering_leaderboard_has_no_previous_rank(exports):
    snapshots = leaderboards.leaderboard_history(exports)
    assert collect_sorted(
        snapshots, "run_date", "repo_id", "repo_rank", "previous_rank"
    ) == [
        (JANUARY, "a/one", 1, None),
        (FEBRUARY, "b/two", 1, None),
        (MARCH, "a/one", 2, None),
        (MARCH, "b/two", 1, 1),
    ]


def test_bot_only_repository_has_no_human_rank(exports):
    ranks = leaderboards.leaderboard_excluding_bots(exports, MARCH)
    assert collect_sorted(ranks, "repo_id", "human_rank", "standard_rank") == [
        ("a/one", 1, 2),
        ("b/two", None, 1),
    ]
