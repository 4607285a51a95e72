"""End-to-end job tests on a persisted warehouse: loading, building and recovering from failures."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forgeboard.models import gold, silver
from forgeboard.plans import recurring
from forgeboard.plans.backfill import backfill_commits
from forgeboard.plans.build import build, snapshot, update_silver
from forgeboard.plans.loader import LoadRule, Strategy, ingest, load_bronze
from forgeboard.plans.refresh import ContributorRefresh, FactRefresh
from forgeboard.plans.release import release
from forgeboard.plans.warehouse import Warehouse
from forgeboard.reports.queries import repository_change_log
from forgeboard.schemas import COMMITS, ISSUES, REPOSITORIES
from forgeboard.storage import layout
from tests.support import (
    at,
    to_multiset,
    make_exports,
    collect_sorted,
    plan_of,
    capture_all_write_plans,
    capture_table_write_plans,
    records,
    count_scans,
    count_shuffles,
    stopping_before_write,
)

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)

COMMIT_ROWS = records(
    "export_date sha repo_full_name author_login committer_login author_date committer_date",
    (JANUARY, "moved", "a/one", "ann", "ann", "01-20", "01-20"),
    (JANUARY, "homeless", None, "bob", "bob", "01-21", "01-21"),
    (JANUARY, None, "a/one", "ann", "ann", "01-22", "01-22"),
    (FEBRUARY, "moved", "b/two", "ann", "ann", "01-20", "02-05"),
    (FEBRUARY, "homeless", "a/one", "bob", "bob", "01-21", "02-10"),
    (FEBRUARY, "late", "a/one", "ann", "ann", "2023-12-24", "2023-12-24"),
    (FEBRUARY, "new", "a/one", "ann", "bob", "02-10", "02-10"),
    (FEBRUARY, None, "a/one", "ann", "ann", "02-11", "02-11"),
)
ISSUE_ROWS = records(
    "export_date repo_full_name issue_number is_pull_request created_at updated_at closed_at",
    (JANUARY, "a/one", 1, False, "01-02", "01-03", "01-03"),
    (FEBRUARY, "a/one", 1, False, "01-02", "02-02", None),
)


@pytest.fixture
def exports(spark):
    repo_rows = [{"export_date": JANUARY, "full_name": "a/one", "archived": False}]
    return make_exports(
        spark, repositories=repo_rows, commits=COMMIT_ROWS, issues=ISSUE_ROWS
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), FEBRUARY)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def write_issues_csv(landing_dir, *lines):
    header = "repo_full_name,issue_number,updated_at,state"
    (landing_dir / "raw_issues_1.csv").write_text("\n".join([header, *lines]))


@pytest.mark.parametrize(
    ("strategy", "states"),
    [
        (Strategy.REPLACE, [(1, "closed"), (2, "stale")]),
        (Strategy.APPEND_NEW, [(1, "open"), (2, "open"), (3, "open")]),
        (Strategy.UPSERT, [(1, "closed"), (2, "stale"), (3, "open")]),
        (Strategy.NEWEST, [(1, "closed"), (2, "open"), (3, "open")]),
    ],
)
def test_ingest_applies_load_strategy(warehouse, landing, strategy, states):
    rule = LoadRule(ISSUES, strategy)
    write_issues_csv(
        landing, *[f"a/one,{number},2024-01-02 00:00:00,open" for number in (1, 2, 3)]
    )
    assert ingest(warehouse, str(landing), rule).mode == "CREATE"

    write_issues_csv(
        landing, "a/one,1,2024-01-03 00:00:00,closed", "a/one,2.0,,stale", "cut off"
    )
    result = ingest(warehouse, str(landing), rule)
    assert result.mode == strategy.value
    assert collect_sorted(result.stored, "issue_number", "state") == states
    assert collect_sorted(warehouse.rejected(ISSUES).read(), "record") == [("cut off",)]


def test_full_refresh_skips_table_without_input_files(warehouse, landing):
    write_issues_csv(landing, "a/one,1,,open")
    load_bronze(warehouse, str(landing))
    unmatched_rules = [LoadRule(ISSUES, Strategy.REPLACE, pattern="tickets_*.csv")]
    report_df = load_bronze(
        warehouse, str(landing), full_refresh=True, rules=unmatched_rules
    )
    assert collect_sorted(report_df) == [("raw_issues", "SKIP", 0, 0, 0, 1)]


@pytest.mark.parametrize(
    ("table", "label"),
    [
        ("raw_commits", "2024-02-29"),
        ("stg_commits", "bronze-2"),
        ("scoring_repositories", ""),
    ],
)
def test_failed_run_resumes_and_is_idempotent(
    warehouse, exports, monkeypatch, table, label
):
    with stopping_before_write(monkeypatch, table, label):
        recurring.run_incremental(warehouse, exports)
    restarted = Warehouse(warehouse.spark, warehouse.root, FEBRUARY)
    recurring.run_incremental(restarted, exports)

    sha_counts = Counter(row.sha for row in restarted.read("raw_commits").collect())
    assert sha_counts == {"moved": 1, "homeless": 1, "late": 1, "new": 1, None: 2}
    silver_commits = collect_sorted(restarted.read("stg_commits"), "commit_sha")
    assert silver_commits == [("homeless",), ("moved",), ("new",)]
    scores_df = restarted.read("scoring_repositories")
    assert collect_sorted(scores_df, "repo_id", "commits_30d") == [("a/one", 1)]

    mtimes_before = get_file_mtimes(warehouse.root)
    recurring.run_incremental(restarted, exports)
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_full_refresh_loads_late_rows_excluded_by_watermark(warehouse, exports):
    for month in (1, 2):
        warehouse.bronze(COMMITS).append(
            exports.commits.where(f"month(export_date) = {month}")
        )
        update_silver(warehouse, COMMITS)
    assert ("late",) not in collect_sorted(warehouse.read("stg_commits"), "commit_sha")
    update_silver(warehouse, COMMITS, full_refresh=True)
    assert ("late",) in collect_sorted(warehouse.read("stg_commits"), "commit_sha")


def test_newest_state_is_independent_of_export_order(warehouse, exports):
    recurring.run_newest_state(warehouse, exports.where("month(export_date) = 2"))
    recurring.run_newest_state(warehouse, exports)
    assert collect_sorted(warehouse.read("stg_commits"), "commit_sha", "repo_id") == [
        ("homeless", "a/one"),
        ("late", "a/one"),
        ("moved", "b/two"),
        ("new", "a/one"),
    ]
    assert collect_sorted(warehouse.read("stg_issues"), "closed_at") == [(None,)]
    assert collect_sorted(warehouse.keyless(COMMITS).read(), "export_date") == [
        (JANUARY,),
        (FEBRUARY,),
    ]


def test_newest_state_rejects_bronze_table_with_duplicate_keys(warehouse, exports):
    warehouse.bronze(COMMITS).replace(exports.commits)
    with pytest.raises(ValueError, match="holds a key twice"):
        recurring.run_newest_state(warehouse, exports.where("false"))


@pytest.mark.parametrize("table", ["raw_issues", "fact_repo_activity"])
def test_fact_refresh_retracts_superseded_rows(
    spark, tmp_path, exports, monkeypatch, table
):
    with stopping_before_write(monkeypatch, table, "2024-02-29"):
        FactRefresh(spark, str(tmp_path)).catch_up(exports)
    refresh = FactRefresh(spark, str(tmp_path))
    columns = (
        "repo_id",
        "date_id",
        "commits_count",
        "unique_committers",
        "avg_issue_close_hours",
    )
    assert collect_sorted(refresh.table.read(), *columns) == [
        (None, 20240121, 0, 0, None),
        ("a/one", 20240102, 0, 0, 24.0),
        ("a/one", 20240103, 0, 0, None),
        ("a/one", 20240120, 1, 1, None),
    ]
    assert collect_sorted(refresh.catch_up(exports), *columns) == [
        ("a/one", 20231224, 1, 1, None),
        ("a/one", 20240102, 0, 0, None),
        ("a/one", 20240210, 2, 1, None),
        ("b/two", 20240205, 1, 1, None),
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    refresh.catch_up(exports)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_fact_refresh_writes_only_changed_days(spark, tmp_path, exports):
    refresh = FactRefresh(spark, str(tmp_path))
    refresh.apply(
        exports._replace(commits=exports.commits.where("sha <> 'late'")), "first"
    )
    refresh.apply(exports, "second")
    written_df = refresh.table.read_load("second")
    assert collect_sorted(written_df, *gold.FACT_KEY) == [("a/one", date(2023, 12, 24))]


def test_contributor_refresh_counts_each_repository_once(
    spark, tmp_path, exports, monkeypatch
):
    with stopping_before_write(monkeypatch, "dim_contributor", "2024-02-29"):
        ContributorRefresh(spark, str(tmp_path)).catch_up(exports)
    assert collect_sorted(
        ContributorRefresh(spark, str(tmp_path)).catch_up(exports)
    ) == [
        ("ann", at("2023-12-24"), 2, 4, JANUARY, FEBRUARY),
        ("bob", at("01-21"), 1, 2, JANUARY, FEBRUARY),
    ]


def _make_warehouse_job(run_pipeline):
    def job(spark, warehouse_dir, exports):
        warehouse = Warehouse(spark, warehouse_dir, FEBRUARY)
        run_pipeline(warehouse, exports)
        return warehouse.read("fact_repo_activity")

    return job


@pytest.mark.parametrize(
    "job",
    [
        _make_warehouse_job(recurring.run_incremental),
        _make_warehouse_job(recurring.run_newest_state),
        lambda spark, state_dir, exports: FactRefresh(spark, state_dir).catch_up(
            exports
        ),
        lambda spark, state_dir, exports: ContributorRefresh(spark, state_dir).catch_up(
            exports
        ),
    ],
    ids=["incremental", "newest state", "fact", "contributors"],
)
def test_loads_late_arriving_export(spark, tmp_path, exports, job):
    columns = "export_date repo_full_name pr_number user_login created_at"
    late_prs = records(columns, (FEBRUARY, "a/one", 2, "eve", "02-03"))
    all_exports = exports._replace(
        pull_requests=make_exports(spark, pull_requests=late_prs).pull_requests
    )
    before = to_multiset(job(spark, f"{tmp_path}/twice", exports))
    expected = to_multiset(job(spark, f"{tmp_path}/once", all_exports))
    assert (
        to_multiset(job(spark, f"{tmp_path}/twice", all_exports)) == expected != before
    )


def test_interrupted_batch_completes_before_late_export(
    spark, tmp_path, exports, monkeypatch
):
    partial_exports = exports._replace(
        issues=exports.issues.where("month(export_date) = 1")
    )
    with stopping_before_write(monkeypatch, "journal", "2024-02-29"):
        FactRefresh(spark, f"{tmp_path}/stopped").catch_up(partial_exports)
    expected_df = FactRefresh(spark, f"{tmp_path}/once").catch_up(exports)
    assert to_multiset(
        FactRefresh(spark, f"{tmp_path}/stopped").catch_up(exports)
    ) == to_multiset(expected_df)


def test_history_reports_read_warehouse_snapshots(spark, warehouse):
    for repo_state in (("a/one", "01-05", "Go"), ("a/one", "02-05", "Rust")):
        repo_rows = records("full_name updated_at language", repo_state)
        warehouse.bronze(REPOSITORIES).replace(
            make_exports(spark, repositories=repo_rows).repositories
        )
        snapshot(warehouse)
    changes = collect_sorted(repository_change_log(spark, warehouse.root))
    assert changes == [("a/one", at("02-05"), "language", "Go", "Rust")]


def test_backfill_writes_only_partitions_with_new_commits(warehouse, tmp_path, exports):
    table = warehouse.tables["stg_commits"]
    table.replace(silver.stg_commits(exports.commits.where("sha <> 'late'")))
    mtimes_before = get_file_mtimes(tmp_path)
    assert collect_sorted(backfill_commits(table, exports.commits)) == [
        (date(2023, 12, 1), 0, 1, 1),
        (date(2024, 1, 1), 4, 0, 4),
        (date(2024, 2, 1), 1, 0, 1),
    ]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    new_files = set(tmp_path.rglob("*.parquet")) - set(mtimes_before)
    assert {path.parent.name for path in new_files} == {"load_part=202312"}
    assert backfill_commits(table, exports.commits).where("rows_added > 0").isEmpty()


def test_view_is_recomputed_and_table_is_persisted(spark, warehouse):
    df = spark.range(1).selectExpr("current_timestamp() AS computed_at")
    for materialization in ("view", "table"):
        warehouse.materialize(df, "gold", f"own_{materialization}", materialization)
    assert spark.table("gold_own_view").first() != spark.table("gold_own_view").first()
    assert (
        spark.table("gold_own_table").first() == spark.table("gold_own_table").first()
    )
    with pytest.raises(ValueError, match="'table' or a 'view'"):
        warehouse.materialize(df, "gold", "own", "incremental")


def test_release_includes_external_bronze_tables(spark, tmp_path, awkward_dir):
    warehouse = Warehouse(spark, str(tmp_path), FEBRUARY, bronze_dir=awkward_dir)
    build(warehouse)
    table_names = release(warehouse, prefix="outside_")
    assert len(table_names) == 13
    for name in table_names:
        assert to_multiset(spark.newSession().table(name)) == to_multiset(
            warehouse.read(name.partition(".")[2])
        )


@pytest.fixture
def large_writes(monkeypatch):
    """Capture table write plans, simulating large tables with one bucket per shuffle partition."""
    monkeypatch.setattr(layout, "BUCKET_BYTES", 1)
    return capture_table_write_plans(monkeypatch)


def test_fact_refresh_merges_changed_days_using_bucketed_scan(
    shuffling, tmp_path, large_writes
):
    null_repo_commit = {
        **COMMIT_ROWS[1],
        "export_date": FEBRUARY,
        "sha": "homeless too",
    }
    exports = make_exports(shuffling, commits=[*COMMIT_ROWS[:4], null_repo_commit])
    facts_df = FactRefresh(shuffling, str(tmp_path)).catch_up(exports)
    assert collect_sorted(facts_df, "repo_id", "date_id") == [
        (None, 20240121),
        ("b/two", 20240205),
    ]
    assert "Bucketed: true" in large_writes["fact_repo_activity"][-1]


# Days with a null repository need a separate scan if they can't be broadcast.
@pytest.mark.parametrize(("broadcast_limit", "scans"), [("100", 1), ("-1", 2)])
def test_fact_refresh_minimizes_journal_scans(
    shuffling, tmp_path, monkeypatch, broadcast_limit, scans
):
    shuffling.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    edge_cases = records(
        "export_date sha repo_full_name committer_login committer_date",
        (JANUARY, "untouched", "b/two", "ann", "01-10"),
        (JANUARY, "untouched and homeless", None, "ann", "01-10"),
        (FEBRUARY, "nameless", "a/one", None, "02-10"),
        (FEBRUARY, "undated", "a/one", "ann", None),
        (FEBRUARY, "homeless too", None, "ann", "01-25"),
    )
    exports = make_exports(
        shuffling, commits=2 * [*COMMIT_ROWS, *edge_cases], issues=ISSUE_ROWS
    )
    refresh = FactRefresh(shuffling, str(tmp_path))
    refresh.catch_up(exports.where("month(export_date) = 1"))
    plans = capture_all_write_plans(monkeypatch)
    columns = (
        "repo_id",
        "date_id",
        "commits_count",
        "unique_committers",
        "issues_opened",
    )
    assert collect_sorted(refresh.catch_up(exports), *columns) == [
        (None, 20240110, 0, 0, 0),
        (None, 20240125, 0, 0, 0),
        ("a/one", 20231224, 1, 1, 0),
        ("a/one", 20240102, 0, 0, 1),
        ("a/one", 20240210, 3, 1, 0),
        ("b/two", 20240110, 1, 1, 0),
        ("b/two", 20240205, 1, 1, 0),
    ]
    assert count_scans("journal/load_id=00000001", plans) == scans
    assert "IsNotNull(superseded.export_date)" in "".join(plans)


def test_newest_state_shuffles_each_export_once(warehouse, exports, large_writes):
    recurring.run_newest_state(warehouse, exports)
    merge_plans = [plan for plan in large_writes["raw_commits"] if "hash(sha" in plan]
    assert ["REBALANCE" in plan for plan in merge_plans] == [False, False]
    key_counts_df = warehouse.read_bronze(COMMITS, by_key=True).groupBy("sha").count()
    assert count_shuffles("sha", plan_of(key_counts_df)) == 0
    files = Path(warehouse.bronze(COMMITS).path).rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_newest_state_scans_bronze_once_per_export(warehouse, exports, monkeypatch):
    plans = capture_all_write_plans(monkeypatch)
    recurring.run_newest_state(warehouse, exports)
    merge_plans = [plan for plan in plans if "commit_sha" not in plan]
    assert count_scans("bronze/raw_commits", merge_plans) == 1


def test_incremental_run_shuffles_new_commits_once(shuffling, tmp_path, large_writes):
    warehouse = Warehouse(shuffling, str(tmp_path), FEBRUARY)
    recurring.run_incremental(warehouse, make_exports(shuffling, commits=COMMIT_ROWS))
    assert [
        count_shuffles("message", plan) for plan in large_writes["raw_commits"]
    ] == [1, 1]
    assert warehouse.read("raw_commits").count() == 6


def test_resumed_run_shuffles_each_export_once(
    shuffling, tmp_path, monkeypatch, large_writes
):
    exports = make_exports(shuffling, commits=COMMIT_ROWS)
    with stopping_before_write(monkeypatch, "stg_commits", "bronze-2"):
        recurring.run_incremental(
            Warehouse(shuffling, str(tmp_path), FEBRUARY), exports
        )
    recurring.run_incremental(Warehouse(shuffling, str(tmp_path), FEBRUARY), exports)
    assert [
        count_shuffles("message", plan) for plan in large_writes["raw_commits"]
    ] == [1, 1]
    assert len(large_writes["stg_commits"]) == 2


def test_newest_strategy_deduplicates_and_buckets_in_one_shuffle(
    warehouse, landing, large_writes
):
    write_issues_csv(landing, "a/one,1,,open", "a/one,1,2024-01-03 00:00:00,closed")
    result = ingest(warehouse, str(landing), LoadRule(ISSUES, Strategy.NEWEST))
    assert collect_sorted(result.stored, "state") == [("closed",)]
    assert count_shuffles("issue_number", large_writes["raw_issues"][-1]) == 1


def test_resumed_run_writes_messages_without_shuffle(
    warehouse, exports, monkeypatch, large_writes
):
    with stopping_before_write(monkeypatch, "stg_commits", "bronze-2"):
        recurring.run_incremental(warehouse, exports)
    recurring.run_incremental(
        Warehouse(warehouse.spark, warehouse.root, FEBRUARY), exports
    )
    assert [
        count_shuffles("message", plan) for plan in large_writes["stg_commits"]
    ] == [0, 0]
    assert [name for name in large_writes if name.startswith("raw_")] == []
    silver_commits = warehouse.tables["stg_commits"]
    assert [partition.part for partition in silver_commits.current_pieces()] == [
        202401,
        202402,
    ]
    assert collect_sorted(silver_commits.read(), "commit_sha") == [
        ("homeless",),
        ("moved",),
        ("new",),
    ]
