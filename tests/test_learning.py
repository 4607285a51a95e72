"""Test that ML models beat naive baselines on holdout data without target leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime
from functools import partial
from shutil import copytree

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from forgeboard.learning import queries
from forgeboard.learning.fitting import classify, with_target_encoding
from forgeboard.learning.outlook import forecast_commits
from forgeboard.learning.peers import SIZE_FEATURES, peer_groups
from forgeboard.models import sql as models
from forgeboard.network.sql import LINKS
from forgeboard.operators.frames import create_local_df
from forgeboard.reports.sql import APPLIED_COMMITS
from forgeboard.runtime.session import run_concurrently
from forgeboard.schemas import COMMITS, ISSUES, PULL_REQUESTS, REPOSITORIES
from forgeboard.sources.exports import raw_path
from tests.support import assert_same_rows, collect_sorted, run_sql, fetch_sql_rows

CUTOFF = datetime(2024, 1, 1)

# Expected rows for each model, excluding the prediction, which is always the last column.
HOLDOUT_SQL = {
    queries.predict_pr_merge: f"""
        SELECT repo_full_name, pr_number, merged_at IS NOT NULL FROM ({models.LATEST_PULL_REQUESTS})
        WHERE created_at >= '{CUTOFF}' AND closed_at IS NOT NULL""",
    queries.predict_issue_close_time: f"""
        SELECT repo_full_name, issue_number, date_diff('hour', created_at, closed_at)
        FROM ({models.LATEST_ISSUES})
        WHERE NOT is_pull_request AND created_at BETWEEN '{CUTOFF}' AND closed_at""",
    queries.predict_repo_dormancy: f"""
        SELECT repo_id, NOT bool_or(day BETWEEN '2024-01-01' AND '2024-03-31')
        FROM ({APPLIED_COMMITS})
        GROUP BY repo_id HAVING bool_or(day BETWEEN '2023-10-01' AND '2023-12-31')""",
    queries.forecast_repo_commits: f"""
        SELECT repo_id, count(DISTINCT sha) FILTER (last_day(day) = '2024-02-29'),
               count(DISTINCT sha) FILTER (last_day(day) = '2024-03-31')
        FROM ({APPLIED_COMMITS}) GROUP BY repo_id HAVING min(day) < '2024-03-01'""",
    queries.infer_missing_language: f"""
        SELECT full_name, language FROM ({models.LATEST_REPOSITORIES})
        WHERE language IS NULL OR created_at >= '2023-07-01'""",
    queries.cluster_repositories: """
        SELECT repo_full_name, count(DISTINCT sha), count(DISTINCT author_login),
               count(DISTINCT pr_number), count(DISTINCT issue_number)
        FROM (FROM raw_commits WHERE sha IS NOT NULL
              UNION ALL BY NAME FROM raw_pull_requests WHERE pr_number IS NOT NULL
              UNION ALL BY NAME
              FROM raw_issues WHERE issue_number IS NOT NULL AND NOT is_pull_request)
        WHERE repo_full_name IS NOT NULL GROUP BY repo_full_name""",
}

# Per model: the label column, the source table, and SQL that alters its holdout labels.
LEAKAGE_CASES = {
    queries.predict_pr_merge: (
        "is_merged",
        PULL_REQUESTS,
        f"""SELECT * REPLACE (if(created_at >= '{CUTOFF}', NULL, merged_at) AS merged_at)
            FROM ({models.LATEST_PULL_REQUESTS})""",
    ),
    queries.predict_issue_close_time: (
        "actual_hours",
        ISSUES,
        f"""SELECT * REPLACE (
                if(created_at BETWEEN '{CUTOFF}' AND closed_at, created_at, closed_at) AS closed_at)
            FROM ({models.LATEST_ISSUES})""",
    ),
    queries.predict_repo_dormancy: (
        "went_dormant",
        COMMITS,
        f"FROM raw_commits WHERE committer_date < '{CUTOFF}'",
    ),
    queries.forecast_repo_commits: (
        "actual_commits",
        COMMITS,
        "FROM raw_commits WHERE committer_date < '2024-03-01'",
    ),
    queries.infer_missing_language: (
        "known_language",
        REPOSITORIES,
        f"""SELECT * REPLACE (if(created_at >= '2023-07-01', 'Other', language) AS language)
            FROM ({models.LATEST_REPOSITORIES})""",
    ),
    queries.recommend_repositories: (
        None,
        COMMITS,
        f"FROM raw_commits WHERE author_date < '{CUTOFF}'",
    ),
}


def fit_every_model(spark, data_dir):
    ml_queries = list(HOLDOUT_SQL | LEAKAGE_CASES)
    results = run_concurrently(
        spark, [partial(query, spark, data_dir) for query in ml_queries]
    )
    return dict(zip(ml_queries, results))


@pytest.fixture(scope="module")
def on_awkward_data(spark, awkward_dir):
    return fit_every_model(spark, awkward_dir)


@pytest.fixture(scope="module")
def predicted(spark, large_sample_dir):
    results = fit_every_model(spark, large_sample_dir)
    return lambda query: pd.DataFrame(
        results[query].collect(), columns=results[query].columns
    )


def area_under_roc(labels, scores):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def split_links_at_cutoff(data_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for repo, author in fetch_sql_rows(
        f"{LINKS} AND author_date < '{CUTOFF}'", data_dir
    ):
        train[author].add(repo)
    eligible = set().union(*train.values())
    for repo, author in fetch_sql_rows(LINKS, data_dir):
        if author in train and repo in eligible and repo not in train[author]:
            holdout[author].add(repo)
    return train, holdout


@pytest.mark.parametrize("query", HOLDOUT_SQL)
def test_every_holdout_row_has_valid_prediction(awkward_dir, on_awkward_data, query):
    rows = collect_sorted(on_awkward_data[query])
    assert_same_rows(
        [row[:-1] for row in rows], fetch_sql_rows(HOLDOUT_SQL[query], awkward_dir)
    )
    assert all(isinstance(row[-1], str) or 0 <= row[-1] < float("inf") for row in rows)


@pytest.mark.parametrize("query", LEAKAGE_CASES)
def test_predictions_have_no_target_leakage(
    spark, awkward_dir, on_awkward_data, tmp_path, query
):
    label_col, source, altered_sql = LEAKAGE_CASES[query]
    altered_dir = str(copytree(awkward_dir, tmp_path / "tables"))
    pq.write_table(run_sql(altered_sql, awkward_dir), raw_path(altered_dir, source))

    original_df = on_awkward_data[query]
    altered_df = query(spark, altered_dir)
    columns = [name for name in original_df.columns if name != label_col]
    assert not original_df.isEmpty()
    assert_same_rows(
        collect_sorted(altered_df, *columns), collect_sorted(original_df, *columns)
    )


def test_target_encoding_is_leave_one_out(spark):
    rows = [
        ("pair", 1.0),
        ("pair", 3.0),
        ("pair", None),
        ("alone", 5.0),
        ("unseen", None),
    ]
    df = create_local_df(spark, "team string, label double", rows)
    assert collect_sorted(
        with_target_encoding(df, "team", "effect", mean_label=0, caution=1)
    ) == [
        ("alone", 5.0, 0.0),
        ("pair", None, 4 / 3),
        ("pair", 1.0, 1.5),
        ("pair", 3.0, 0.5),
        ("unseen", None, 0.0),
    ]


def test_classify_predicts_constant_for_single_class(spark):
    df = create_local_df(
        spark, "size int, label double", [(1, 1.0), (2, 1.0), (3, None)]
    )
    assert collect_sorted(classify(df, ["size"]), "size", "estimate") == [(3, 1.0)]


def test_pr_merge_model_meets_auc_threshold(predicted):
    predictions = predicted(queries.predict_pr_merge)
    assert predictions.merge_probability.between(0, 1).all()
    assert area_under_roc(predictions.is_merged, predictions.merge_probability) >= 0.62


def test_dormancy_model_meets_auc_threshold(predicted):
    predictions = predicted(queries.predict_repo_dormancy)
    assert predictions.dormancy_probability.between(0, 1).all()
    assert (
        area_under_roc(predictions.went_dormant, predictions.dormancy_probability)
        >= 0.62
    )


def test_close_time_model_beats_median_baseline(predicted, large_sample_dir):
    [(median,)] = fetch_sql_rows(
        f"""SELECT median(date_diff('hour', created_at, closed_at)) FROM ({models.LATEST_ISSUES})
            WHERE NOT is_pull_request AND closed_at >= created_at AND closed_at < '{CUTOFF}'""",
        large_sample_dir,
    )
    predictions = predicted(queries.predict_issue_close_time)
    log_actual = np.log1p(predictions.actual_hours)
    log_mae = (log_actual - np.log1p(predictions.predicted_hours)).abs().mean()
    assert log_mae <= 0.95 * (log_actual - np.log1p(median)).abs().mean()


def test_forecast_beats_previous_month_baseline(predicted):
    log_counts = np.log1p(predicted(queries.forecast_repo_commits).set_index("repo_id"))
    msle = (log_counts.sub(log_counts.actual_commits, axis="index") ** 2).mean()
    assert msle.predicted_commits < msle.previous_commits


def test_forecast_trains_on_commits_from_earlier_years(spark, sample_dir):
    commits = queries.stg_commits(spark, sample_dir)
    month = date(2024, 3, 1)
    extra = commits.where(
        "year(committer_date) = 2020 AND month(committer_date) % 2 = 0"
    )
    augmented = commits.union(
        extra.withColumn("commit_sha", extra.commit_sha.substr(2, 39))
    )
    before, after = (
        collect_sorted(forecast_commits(df, month)) for df in (commits, augmented)
    )
    assert [row[:3] for row in before] == [row[:3] for row in after]
    assert [row[3] for row in before] != pytest.approx(
        [row[3] for row in after], rel=1e-3
    )


def test_language_inference_beats_majority_class_baseline(predicted):
    predictions = predicted(queries.infer_missing_language).dropna(
        subset="known_language"
    )
    baseline = predictions.known_language.value_counts(normalize=True).max()
    assert (
        predictions.predicted_language == predictions.known_language
    ).mean() >= baseline + 0.15


def test_clusters_are_compact_and_converged(predicted):
    clusters = predicted(queries.cluster_repositories)
    points = np.log1p(clusters[list(SIZE_FEATURES)])
    centroids = points.groupby(clusters.cluster_id).mean()
    assert list(centroids.index) == list(range(6))
    assert centroids.sum(axis="columns").is_monotonic_increasing

    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    total_sum_squares = ((points - points.mean()) ** 2).to_numpy().sum()
    assert (
        squared_distances[clusters.index, clusters.cluster_id].sum()
        <= 0.2 * total_sum_squares
    )
    assert (squared_distances.argmin(axis=1) == clusters.cluster_id).mean() >= 0.95


@pytest.mark.parametrize("sizes", [[5, 5], [5, 90, 5]])
def test_cluster_count_is_capped_by_distinct_points(spark, sizes):
    schema = ", ".join(f"{name} bigint" for name in SIZE_FEATURES)
    clusters = peer_groups(
        create_local_df(spark, schema, [(size, 1, 0, 0) for size in sizes])
    )
    assert collect_sorted(clusters, "commits", "cluster_id") == [
        (n, int(n > 5)) for n in sorted(sizes)
    ]


def test_recommendations_double_popularity_baseline_hit_rate(
    predicted, large_sample_dir
):
    train, holdout = split_links_at_cutoff(large_sample_dir)
    popularity = Counter(repo for repos in train.values() for repo in repos)
    ranked = sorted(popularity, key=lambda repo: (-popularity[repo], repo))
    baseline = {
        author: [repo for repo in ranked if repo not in train[author]][:10]
        for author in holdout
    }
    predictions = predicted(queries.recommend_repositories)
    recommended = predictions.groupby("contributor_id").repo_id.agg(list)

    def count_hits(recommendations):
        return sum(
            not repos.isdisjoint(recommendations[author])
            for author, repos in holdout.items()
        )

    assert count_hits(recommended) >= 2 * count_hits(baseline)


def test_recommends_up_to_ten_unseen_repositories_per_author(
    awkward_dir, on_awkward_data
):
    train, _ = split_links_at_cutoff(awkward_dir)
    eligible = set().union(*train.values())
    recommended = defaultdict(list)
    for author, rank, repo in collect_sorted(
        on_awkward_data[queries.recommend_repositories]
    ):
        recommended[author].append(repo)
        assert rank == len(recommended[author])
    assert set(recommended) <= set(train)
    for author, seen in train.items():
        assert set(recommended[author]) <= eligible - seen
        assert (
            len(set(recommended[author]))
            == len(recommended[author])
            == min(10, len(eligible - seen))
        )
