"""Test that each data quality check detects injected errors without false positives."""

import pytest

from forgeboard.operators.frames import create_local_df
from forgeboard.quality import anomalies, checks
from forgeboard.quality.suite import run_suite
from tests.support import make_exports, collect_sorted, records


@pytest.fixture
def names(spark):
    return lambda *values: create_local_df(
        spark, "repo_id string", [(value,) for value in values]
    )


def test_column_checks_are_case_sensitive_and_only_not_null_flags_nulls(names):
    df = names("a", "a", "A", "", "", None, None)
    assert collect_sorted(checks.check_unique(df, ["repo_id"])) == [("", 2), ("a", 2)]
    assert collect_sorted(checks.check_not_null(df, "repo_id")) == [(None,), (None,)]
    assert collect_sorted(checks.check_accepted_values(df, "repo_id", ["a"])) == [
        ("", 2),
        ("A", 1),
    ]
    orphans = checks.check_relationships(
        df, "repo_id", names("a", "a", None), "repo_id"
    )
    assert collect_sorted(orphans) == [("", 2), ("A", 1)]


def test_merge_rate_check_flags_more_merged_than_opened_prs(spark):
    schema = (
        "repo_id string, total_prs_lifetime_lifetime int, total_merged_lifetime int"
    )
    scores = create_local_df(
        spark, schema, [("fewer", 2, 1), ("equal", 2, 2), ("more", 2, 3)]
    )
    assert collect_sorted(checks.check_merge_rate(scores)) == [("more", 2, 3)]


def test_ranking_check_flags_first_rank_without_top_score(spark):
    rows = [("best", 90.0, 1), ("impostor", 80.0, 1), ("third", 70.0, 3)]
    scores = create_local_df(
        spark, "repo_id string, score_global double, repo_rank int", rows
    )
    assert collect_sorted(checks.check_ranking(scores)) == [("impostor", 80.0, 1)]


def test_completeness_check_flags_unscored_repository_per_active_day(names):
    repositories = names("scored", "missed", "idle")
    fact = names("scored", "missed", "missed", "unlisted", None)
    assert (
        collect_sorted(checks.check_completeness(repositories, fact, names("scored")))
        == [("missed",)] * 2
    )


def test_suite_marks_erroring_check_as_failed_and_continues(spark, names):
    tests = {
        "passes": lambda read: checks.check_unique(read("names"), ["repo_id"]),
        "lacks its column": lambda read: checks.check_not_null(read("names"), "owner"),
        "isn't met": lambda read: checks.check_not_null(read("names"), "repo_id"),
    }
    assert collect_sorted(run_suite(spark, lambda table: names("a", None), tests)) == [
        ("isn't met", 1, False),
        ("lacks its column", None, False),
        ("passes", 0, True),
    ]


def test_clock_anomalies_are_classified_by_type(spark):
    commits = records(
        "sha author_date committer_date",
        ("sound", "03-31 23:59", "03-31 23:59"),
        ("undated", None, None),
        ("ahead", "04-01 00:00", "03-01"),
        ("unset", None, "1970-01-01"),
        ("reversed", "03-02", "03-01"),
    )
    actual = anomalies.find_clock_anomalies(
        make_exports(spark, commits=commits).commits
    )
    assert collect_sorted(actual, "commit_sha", "problem") == [
        ("ahead", "after_export"),
        ("reversed", "applied_before_written"),
        ("unset", "unset_clock"),
    ]


def test_name_variants_map_to_most_frequent_spelling_per_entity_type(spark):
    issues = records("repo_full_name", ("ann",), ("ann",), (" Ann",), ("bob",))
    commits = records("author_login committer_login", ("ANN", "Bob"))
    actual = anomalies.find_name_variants(
        make_exports(spark, commits=commits, issues=issues)
    )
    assert collect_sorted(actual) == [("repository", " Ann", 1, "ann", 2)]
