"""Test that streaming jobs produce the same tables regardless of input batching and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forgeboard.plans.warehouse import Warehouse
from forgeboard.schemas import COMMITS, SOURCES
from forgeboard.sources.exports import export_dates, raw_path, read_exports
from forgeboard.storage import layout
from forgeboard.storage.table import Table
from forgeboard.streaming import board, changes, counts, ingest, monitor, sessions, sql
from forgeboard.streaming.job import watching
from forgeboard.streaming.replay import replay
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    collect_sorted,
    capture_table_write_plans,
    records,
    count_scans,
    stopping_before_write,
)


def by_export(tables):
    """Yield one batch per export date, oldest first."""
    days = sorted(
        {day for table in tables.values() for day in table["export_date"].to_pylist()}
    )
    for day in days:
        date_filter = pc.field("export_date") == day
        yield {source: table.filter(date_filter) for source, table in tables.items()}


def at_random(tables):
    """Randomly split the rows into three batches, each mixing rows from all exports."""
    rng = random.Random(5)
    splits = {
        source: rng.choices(range(3), k=len(table)) for source, table in tables.items()
    }
    for i in range(3):
        yield {
            source: tables[source].filter([n == i for n in splits[source]])
            for source in splits
        }


JOBS = {
    ingest.new_commits: (by_export, sql.STREAM_NEW_COMMITS),
    monitor.quality_monitor: (by_export, sql.STREAM_QUALITY_MONITOR),
    changes.issue_transitions: (by_export, sql.STREAM_ISSUE_TRANSITIONS),
    board.leaderboard: (by_export, sql.STREAM_LEADERBOARD),
    changes.repository_history: (at_random, sql.STREAM_REPOSITORY_HISTORY),
    changes.pull_request_comments: (at_random, sql.STREAM_PR_COMMENTS),
    counts.daily_activity: (at_random, sql.STREAM_DAILY_ACTIVITY),
    counts.sliding_commits: (at_random, sql.STREAM_SLIDING_COMMITS),
    sessions.commit_sessions: (at_random, sql.STREAM_COMMIT_SESSIONS),
}


def write_stream_input(input_dir, tables):
    for source, table in tables.items():
        folder = Path(raw_path(input_dir, source))
        folder.mkdir(exist_ok=True)
        pq.write_table(table, folder / "_incomplete")
        (folder / "_incomplete").rename(
            folder / f"{len(list(folder.iterdir()))}.parquet"
        )


def fail_before_commit(job):
    """Return a copy of the job that fails after writing a batch but before Spark commits it."""

    def store_then_fail(batch_df, label):
        job.store(batch_df, label)
        raise RuntimeError("stopped by the test")

    return replace(job, store=store_then_fail)


def run_with_a_repeated_batch(spark, define, data_dir, folder):
    def create_job():
        return watching(spark, folder, define, f"{folder}/job")

    split_batches, reference_sql = JOBS[define]
    tables = {source: pq.read_table(raw_path(data_dir, source)) for source in SOURCES}
    for batch_id, batch in enumerate(split_batches(tables)):
        write_stream_input(folder, batch)
        if batch_id == 1:
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                fail_before_commit(create_job()).catch_up()
        create_job().catch_up()
    assert_matches_sql(
        create_job().result(), reference_sql, data_dir, allow_more_columns=True
    )


@pytest.fixture(scope="module")
def runs(spark, awkward_dir, tmp_path_factory):
    """Run all jobs concurrently and return their futures, keyed by job definition."""

    def submit_job(define):
        folder = str(tmp_path_factory.mktemp("stream"))
        return pool.submit(
            run_with_a_repeated_batch, spark, define, awkward_dir, folder
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {define: submit_job(define) for define in JOBS}


@pytest.mark.parametrize("define", JOBS)
def test_result_is_independent_of_batching_and_restarts(runs, define):
    runs[define].result()


def test_replay_writes_one_leaderboard_per_export(spark, awkward_dir):
    table = replay(spark, awkward_dir, board.leaderboard).table
    exports = export_dates(*read_exports(spark, awkward_dir))
    assert len(exports) > 3
    assert [load.label for load in table.loads()] == [
        f"batch-{n}" for n in range(len(exports))
    ]


def make_commit_tables(*timestamps):
    columns = (
        "sha repo_full_name author_login committer_login author_date committer_date"
    )
    rows = records(columns, *[(ts, "a/one", "ann", "ann", ts, ts) for ts in timestamps])
    return {COMMITS: make_arrow_table(COMMITS, rows)}


def test_late_commit_merges_two_sessions_after_restart(spark, tmp_path, monkeypatch):
    write_stream_input(
        tmp_path, make_commit_tables("03-01 22:00", "03-02 02:00", "03-02 04:01")
    )
    job = watching(spark, str(tmp_path), sessions.commit_sessions, f"{tmp_path}/job")
    job.catch_up()
    write_stream_input(tmp_path, make_commit_tables("03-02 00:00"))
    with stopping_before_write(monkeypatch, "sessions"):
        job.catch_up()
    assert job.result().count() == 3
    job.catch_up()
    assert collect_sorted(job.result(), "session_start", "session_end", "commits") == [
        (at("03-01 22:00"), at("03-02 02:00"), 3),
        (at("03-02 04:01"), at("03-02 04:01"), 1),
    ]


def test_committer_is_counted_once_per_window_after_restart(
    spark, tmp_path, monkeypatch
):
    write_stream_input(tmp_path, make_commit_tables("01-29 00:00"))
    job = watching(spark, str(tmp_path), counts.sliding_commits, f"{tmp_path}/job")
    job.catch_up()
    write_stream_input(tmp_path, make_commit_tables("01-28 23:59", "01-29 00:00"))
    with stopping_before_write(monkeypatch, "sliding_commits"):
        job.catch_up()
    job.catch_up()
    assert collect_sorted(
        job.result().selectExpr("day(period_start)", "commits", "committers")
    ) == [
        (1, 1, 1),
        (8, 2, 1),
        (15, 2, 1),
        (22, 2, 1),
        (29, 1, 1),
    ]


def test_records_are_ingested_or_quarantined_once_after_restart(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    landing_dir.mkdir()
    # Both records are synthetic; the second is intentionally malformed.
    (landing_dir / "raw_commits_10:00.csv").write_text(
        "sha,verified\nsound,yes\ncut off\n"
    )
    job = ingest.csv_ingest(warehouse, str(landing_dir), COMMITS)
    with stopping_before_write(monkeypatch, "bronze/raw_commits"):
        job.catch_up()
    job.catch_up()
    assert collect_sorted(job.result(), "sha", "verified") == [("sound", "yes")]
    assert collect_sorted(warehouse.rejected(COMMITS).read(), "record") == [
        ("cut off",)
    ]


def test_stream_fails_to_restart_without_checkpoint(spark, tmp_path):
    write_stream_input(tmp_path, make_commit_tables("03-01"))
    job = watching(spark, str(tmp_path), ingest.new_commits, f"{tmp_path}/job")
    job.catch_up()
    with pytest.raises(RuntimeError, match="checkpoint is gone"):
        replace(job, folder=f"{tmp_path}/elsewhere").catch_up()


def test_running_stream_processes_new_files(spark, tmp_path):
    write_stream_input(tmp_path, make_commit_tables("03-01"))
    job = watching(spark, str(tmp_path), ingest.new_commits, f"{tmp_path}/job")
    query = job.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        write_stream_input(tmp_path, make_commit_tables("03-01", "03-02"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.result(), "commit_sha") == [("03-01",), ("03-02",)]


def test_starting_stream_preserves_session_config(spark, tmp_path):
    session = spark.newSession()
    original_conf = session.conf.getAll
    write_stream_input(
        tmp_path, {source: make_arrow_table(source, []) for source in SOURCES}
    )
    watching(
        session, str(tmp_path), counts.daily_activity, f"{tmp_path}/job"
    ).catch_up()
    assert session.conf.getAll == original_conf


def test_daily_activity_reads_each_batch_once(shuffling, tmp_path, monkeypatch, capsys):
    commits = records(
        "sha repo_full_name committer_login committer_date",
        ("early", "a/one", "ann", "03-02"),
        ("repeated", "a/one", "ann", "03-01"),
        ("repeated", "a/one", "ann", "03-01"),
        ("blank", "a/one", "", "03-01"),
        ("nameless", "a/one", None, "03-01"),
        ("homeless", None, "ann", "03-01"),
        ("undated", "a/one", "bob", None),
        (None, "a/one", "bob", "03-01"),
    )
    plans = capture_table_write_plans(monkeypatch)
    write_stream_input(
        tmp_path, {source: make_arrow_table(source, []) for source in SOURCES}
    )
    for batch in (commits, commits[1:]):
        write_stream_input(tmp_path, {COMMITS: make_arrow_table(COMMITS, batch)})
        job = watching(
            shuffling, str(tmp_path), counts.daily_activity, f"{tmp_path}/job"
        )
        query = job.start(availableNow=True)
        query.awaitTermination()
    assert collect_sorted(
        job.result(), "repo_id", "date_id", "commits_count", "unique_committers"
    ) == [
        (None, 20240301, 0, 0),
        ("a/one", 20240301, 8, 2),
        ("a/one", 20240302, 1, 1),
    ]
    # The last micro-batch contains only files from the commits source.
    query.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert count_scans("stash", plans["fact_repo_activity"]) == 1


def test_sliding_counts_merge_with_history_using_bucketed_scans(
    shuffling, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "BUCKET_BYTES", 1)
    plans = capture_table_write_plans(monkeypatch)
    for ts in ("01-29 00:00", "01-30 00:00"):
        write_stream_input(tmp_path, make_commit_tables(ts))
        job = watching(
            shuffling, str(tmp_path), counts.sliding_commits, f"{tmp_path}/job"
        )
        job.catch_up()
    assert collect_sorted(job.result(), "commits", "committers") == 4 * [(2, 1)]
    for table_name in ("counted", "sliding_commits"):
        assert "Bucketed: true" in plans[table_name][-1]
        assert "REBALANCE" not in plans[table_name][-1]
        assert "ObjectHashAggregate" not in plans[table_name][-1]


@pytest.mark.parametrize("stored_by_month", [False, True])
def test_session_recomputation_reads_only_affected_days(
    shuffling, tmp_path, monkeypatch, stored_by_month
):
    write_stream_input(tmp_path, make_commit_tables("03-01 10:00", "03-20 10:00"))
    job = watching(
        shuffling, str(tmp_path), sessions.commit_sessions, f"{tmp_path}/job"
    )
    job.catch_up()
    if stored_by_month:
        monthly_table = Table(
            shuffling, f"{tmp_path}/job/commits", month_of="author_date"
        )
        monthly_table.replace(monthly_table.read().drop("day"))
    join_inputs, real_join = [], sessions.join_spread

    def capture_join(df, *args, **kwargs):
        join_inputs.append(df)
        return real_join(df, *args, **kwargs)

    monkeypatch.setattr(sessions, "join_spread", capture_join)
    write_stream_input(tmp_path, make_commit_tables("03-01 11:00"))
    job.catch_up()
    assert collect_sorted(join_inputs[-1], "sha") == [
        ("03-01 10:00",),
        ("03-01 11:00",),
    ]
    assert collect_sorted(job.result(), "commits") == [(1,), (2,)]
