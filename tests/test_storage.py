"""Test table storage and load strategies. Test rows are (key, time, payload) tuples."""

import re
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from forgeboard.operators.frames import create_local_df
from forgeboard.storage import layout, loading
from forgeboard.storage import table as table_module
from forgeboard.storage.metastore import register_table
from forgeboard.storage.table import Table
from tests.support import (
    to_multiset,
    collect_sorted,
    plan_of,
    capture_all_write_plans,
    capture_table_write_plans,
    count_scans,
    count_shuffles,
)

SCHEMA = "key string, time int, payload string"

append_past_watermark = partial(loading.incremental_append, time="time")
merge_past_watermark = partial(loading.incremental_merge, time="time")
upsert_latest = partial(loading.load_newest, order=["time"])


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_df(spark, SCHEMA, records)


@pytest.fixture
def table(spark, tmp_path, monkeypatch):
    """Return a table with one bucket per shuffle partition to simulate a large table."""
    monkeypatch.setattr(layout, "BUCKET_BYTES", 1)
    return Table(spark, str(tmp_path / "a [table]"), ["key"])


def reopened(table):
    return Table(table.spark, table.path, table.keys)


EXISTING_ROWS = [("a", 5, "stored"), ("b", 3, "stored"), (None, 1, "stored")]
BATCH_ROWS = [
    ("a", 4, "stale"),
    ("b", 6, "newer"),
    ("c", 5, "at the mark"),
    (None, 7, "keyless"),
]
BATCH_ROWS += [("d", 7, "twice"), ("d", 8, "twice"), ("e", None, "undated")]


@pytest.mark.parametrize(
    ("load", "kept", "added"),
    [
        (loading.load_replace, [], BATCH_ROWS),
        (loading.load_append_new, EXISTING_ROWS, BATCH_ROWS[2:]),
        (loading.load_upsert, EXISTING_ROWS[2:], BATCH_ROWS),
        (append_past_watermark, EXISTING_ROWS, [BATCH_ROWS[i] for i in (1, 3, 4, 5)]),
        (
            merge_past_watermark,
            [EXISTING_ROWS[0], EXISTING_ROWS[2]],
            [BATCH_ROWS[i] for i in (1, 3, 5)],
        ),
        (upsert_latest, EXISTING_ROWS[:1], [BATCH_ROWS[i] for i in (1, 2, 5, 6)]),
    ],
    ids=[
        "replace",
        "append new",
        "upsert",
        "append past mark",
        "merge past mark",
        "newest",
    ],
)
def test_load_strategy_is_applied_once_per_label(table, rows, load, kept, added):
    load(table, rows(*EXISTING_ROWS), label="first")
    load(table, rows(*BATCH_ROWS), label="second")
    load(reopened(table), rows(*BATCH_ROWS), label="second")
    load(reopened(table), rows(*EXISTING_ROWS), label="first")
    assert to_multiset(reopened(table).read()) == Counter(kept + added)
    assert table.version() == 2


@pytest.mark.parametrize(
    "load", [append_past_watermark, merge_past_watermark], ids=["append", "merge"]
)
def test_empty_table_has_no_watermark(table, rows, load):
    load(table, rows())
    load(table, rows(("a", 1, "x"), ("b", None, "y")))
    assert table.read().count() == 2


@pytest.mark.parametrize(("keys", "left"), [(["key", "payload"], 2), (["key"], 1)])
def test_merge_supports_composite_keys(spark, tmp_path, rows, keys, left):
    table = Table(spark, str(tmp_path), keys)
    merge_past_watermark(table, rows(("#1", 1, "one repository")))
    merge_past_watermark(table, rows(("#1", 2, "another repository")))
    assert table.read().count() == left


def test_scd2_creates_versions_only_for_newer_timestamps(spark, tmp_path, rows):
    history = Table(spark, str(tmp_path), ["key", "valid_from"])
    snapshots = [
        [
            ("a", 1, "first"),
            ("b", 1, "first"),
            ("c", 1, "first"),
            ("e", None, "undated"),
        ],
        [
            ("a", 2, "second"),
            ("b", 1, "silently changed"),
            ("d", 2, "first"),
            (None, 2, "keyless"),
        ],
        [("a", 1, "stale"), ("d", 3, "outdated at once"), ("d", 4, "second")],
        [("a", 2, "second"), ("d", 5, "third")],
    ]
    for snapshot in snapshots:
        loading.snapshot_scd2(history, rows(*snapshot), ["time"])
    assert collect_sorted(
        history.read(), "key", "valid_from", "valid_to", "payload"
    ) == [
        ("a", 1, 2, "first"),
        ("a", 2, None, "second"),
        ("b", 1, None, "first"),
        ("c", 1, None, "first"),
        ("d", 2, 4, "first"),
        ("d", 4, 5, "second"),
        ("d", 5, None, "third"),
    ]
    assert history.read().select("scd_id").distinct().count() == 7


def test_scd2_closed_version_retains_columns_dropped_by_later_exports(
    spark, tmp_path, rows
):
    history = Table(spark, str(tmp_path), ["key", "valid_from"])
    loading.snapshot_scd2(history, rows(("a", 1, "first")), ["time"])
    loading.snapshot_scd2(
        history, spark.sql("SELECT 'a' AS key, 2 AS time, 7 AS added"), ["time"]
    )
    loading.snapshot_scd2(history, rows(("a", 3, "third")), ["time"])
    assert collect_sorted(
        history.read(), "valid_from", "valid_to", "payload", "added"
    ) == [
        (1, 2, "first", None),
        (2, 3, None, 7),
        (3, None, "third", None),
    ]


def test_read_is_independent_of_reader_key_columns(spark, tmp_path, rows):
    writer = Table(spark, str(tmp_path), ["key", "payload"])
    writer.upsert(rows(("a", 1, "origin"), ("b", 1, "origin")))
    writer.upsert(rows(("a", 2, "fork"), ("b", 2, "origin")))
    for keys in ([], ["key"], writer.keys):
        stored_df = Table(spark, writer.path, keys).read()
        assert collect_sorted(stored_df) == [
            ("a", 1, "origin"),
            ("a", 2, "fork"),
            ("b", 2, "origin"),
        ]
    Table(spark, writer.path, ["key"]).upsert(rows(("a", 3, "rekeyed")))
    assert collect_sorted(writer.read()) == [("a", 3, "rekeyed"), ("b", 2, "origin")]


@pytest.mark.parametrize(
    "load",
    [loading.load_append_new, loading.load_upsert, merge_past_watermark, upsert_latest],
)
def test_keyed_load_does_not_shuffle_existing_rows(
    shuffling, tmp_path, monkeypatch, load
):
    def make_range_df(start, stop, time):
        columns = ("string(id) AS key", f"{time} AS time", "'x' AS payload")
        return shuffling.range(start, stop).selectExpr(*columns)

    joins, real_join = [], Table._joined
    monkeypatch.setattr(
        Table, "_joined", lambda *args: joins.append(real_join(*args)) or joins[-1]
    )
    shuffling.conf.set("spark.sql.shuffle.partitions", "2")
    table = Table(shuffling, str(tmp_path), ["key"])
    table.replace(make_range_df(0, 1000, 1))
    shuffling.conf.set("spark.sql.shuffle.partitions", "7")
    load(table, make_range_df(900, 1100, 2))
    assert table.read().count() == 1100

    assert joins
    for plan in map(plan_of, joins):
        target_side = re.search(r"SortMergeJoin.*?Scan parquet", plan, re.DOTALL)[0]
        assert "Bucketed: true" in plan
        assert "Exchange" not in target_side
    assert not [
        t for t in shuffling.catalog.listTables() if t.name.startswith("forgeboard_")
    ]


def test_upsert_rewrites_only_affected_buckets(spark, table, rows):
    table.replace(rows(*[(str(n), 1, "x") for n in range(100)]))
    before = table.current_pieces()
    table.upsert(rows(("7", 2, "y")))
    assert len(set(before) - set(table.current_pieces())) == 1
    assert "Join" not in plan_of(table.read())
    assert table.read().count() == 100


def test_bucket_count_grows_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "BUCKET_BYTES", 10_000)
    table = Table(spark, str(tmp_path), ["id"])
    for n_rows, n_buckets in ((10, 2), (20, 2), (50_000, 8)):
        table.upsert(spark.range(n_rows))
        assert (table.read().count(), len(table.current_pieces())) == (
            n_rows,
            n_buckets,
        )


def test_monthly_table_reads_prune_partitions(spark, tmp_path):
    days_df = spark.range(100).selectExpr(
        "if(id > 0, DATE '2023-11-01' + int(id), NULL) AS day"
    )
    table = Table(spark, str(tmp_path), ["day"], month_of="day")
    table.replace(days_df)

    def get_months(df):
        return {Path(file).parent.name.partition("=")[2] for file in df.inputFiles()}

    new_year_df = days_df.where("day = '2024-01-01'")
    assert get_months(table.read_latest("day")) == {"202402"}
    assert get_months(table.read_matching(new_year_df)) == {"202401"}
    assert get_months(table.read_months(new_year_df, "day", and_later=True)) == {
        "202401",
        "202402",
    }
    table.upsert(days_df.limit(0), remove=days_df.where("month(day) = 1"))
    assert table.read().count() == 69


def test_watermark_is_read_from_latest_merge(table, rows):
    merge_past_watermark(table, rows(*[(str(n), n, "x") for n in range(100)]))
    merge_past_watermark(table, rows(("7", 200, "y")))
    merge_past_watermark(table, rows(("8", 150, "behind the mark")))
    latest_df = table.read_latest("time")
    assert len({Path(file).parent for file in latest_df.inputFiles()}) == 1
    assert max(row.time for row in latest_df.collect()) == 200


@pytest.mark.parametrize("write", [Table.replace, Table.append, Table.upsert])
def test_failed_write_leaves_table_unchanged(spark, table, rows, write):
    table.replace(rows(*EXISTING_ROWS))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "'a' AS key",
        "int(id) AS time",
        "if(id = 3, raise_error('lost'), 'x') AS payload",
    )
    with pytest.raises(PySparkException):
        write(table, failing_df, "batch")
    assert to_multiset(reopened(table).read()) == Counter(EXISTING_ROWS)
    write(table, rows(("z", 1, "retried")), "batch")
    assert ("z", 1, "retried") in to_multiset(table.read())


def test_files_without_a_success_marker_are_not_read(table, rows):
    table.replace(rows(*EXISTING_ROWS))
    table.upsert(rows(*BATCH_ROWS), "batch")
    next(Path(table.path).glob("*.batch.*/_SUCCESS")).unlink()
    assert to_multiset(table.read()) == Counter(EXISTING_ROWS)
    assert not table.has("batch")


def test_reads_have_snapshot_isolation(table, rows):
    table.replace(rows(*EXISTING_ROWS))
    snapshot_df = table.read()
    table.upsert(rows(*BATCH_ROWS))
    table.replace(rows())
    assert to_multiset(snapshot_df) == Counter(EXISTING_ROWS)
    assert table.read().isEmpty()


def test_deleted_keys_can_be_reinserted(table, rows):
    table.replace(rows(*EXISTING_ROWS[:2]))
    table.upsert(rows(("a", 6, "successor")), remove=rows(*EXISTING_ROWS[:2]))
    assert collect_sorted(table.read()) == [("a", 6, "successor")]
    table.append(rows(("b", 7, "back")))
    assert collect_sorted(reopened(table).read()) == [
        ("a", 6, "successor"),
        ("b", 7, "back"),
    ]


def test_compaction_preserves_rows_and_labels(table, rows, monkeypatch):
    monkeypatch.setattr(table_module, "COMPACT_AFTER", 3)
    for time in range(4):
        table.append(rows(("a", time, "x"), ("b", time, "x")), f"batch-{time}")
    assert [load.kind for load in table.live_loads()] == ["compact", "append"]
    assert len({Path(folder).parent for folder in table.unused_folders()}) == 3
    assert table.has("batch-0")
    assert collect_sorted(table.read(), "key", "time") == [
        (key, n) for key in "ab" for n in range(4)
    ]
    assert collect_sorted(table.read_since(2), "time") == [(2,), (2,), (3,), (3,)]


def test_append_aligns_columns_by_name_and_evolves_schema(spark, table, rows):
    table.replace(rows(("a", 1, "x")))
    table.append(spark.sql("SELECT true AS `is new`, 2 AS time, 'b' AS key"))
    reopened(table).append(rows(("c", 3, "y")))
    assert collect_sorted(
        reopened(table).read(), "key", "time", "payload", "is new"
    ) == [
        ("a", 1, "x", None),
        ("b", 2, None, True),
        ("c", 3, "y", None),
    ]


def test_invalid_operations_raise_errors(spark, table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError, match="label"):
        table.append(rows(), "../elsewhere")
    table.replace(rows())
    with pytest.raises(TypeError, match="time is stored as int"):
        table.append(spark.sql("SELECT 'a' AS key, 'noon' AS time"))
    with pytest.raises(ValueError, match="no key"):
        Table(spark, table.path).upsert(rows())


def test_catalog_exposes_last_registered_table_version(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "it's here"), ["key"])
    table.replace(rows(*EXISTING_ROWS))
    register_table(table, "default.registered")
    table.upsert(
        rows(*BATCH_ROWS).selectExpr("*", "1 AS added"), remove=rows(("b", 0, ""))
    )

    reader_session = spark.newSession()
    assert to_multiset(reader_session.table("default.registered")) == Counter(
        EXISTING_ROWS
    )
    register_table(table, "default.registered")
    assert to_multiset(spark.newSession().table("default.registered")) == to_multiset(
        table.read()
    )


def test_keys_are_not_broadcast_based_on_compressed_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    keys_df = session.range(0, 5000, 1, 1).selectExpr(
        "repeat('k', 200) || id % 100 AS key"
    )
    keys_df.write.parquet(f"{tmp_path}/batch")
    table = Table(session, f"{tmp_path}/table", ["key"])
    table.replace(keys_df.limit(3))
    matched_df = table.read_matching(session.read.parquet(f"{tmp_path}/batch"))
    assert "Broadcast" not in plan_of(matched_df)
    assert matched_df.count() == 3


def test_bucket_count_accounts_for_decoded_size(spark, tmp_path, monkeypatch):
    spark.range(0, 1000, 1, 1).write.parquet(f"{tmp_path}/rows")
    monkeypatch.setattr(
        layout, "BUCKET_BYTES", next(tmp_path.rglob("*.parquet")).stat().st_size
    )
    assert (
        layout.Bucketed.for_rows(spark.read.parquet(f"{tmp_path}/rows"), ("id",)).count
        == 4
    )


def test_appending_new_keys_does_not_rewrite_the_table(
    shuffling, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "BUCKET_BYTES", 8000)
    shuffling.conf.set("spark.sql.shuffle.partitions", "16")
    table = Table(shuffling, str(tmp_path), ["id"])
    for start in (0, 900):
        loading.load_append_new(table, shuffling.range(start, start + 1000))
    assert [load.kind for load in table.loads()] == ["replace", "append"]
    assert table.read().count() == 1900


def test_batch_with_hot_key_is_salted(shuffling, table, monkeypatch):
    plans = capture_table_write_plans(monkeypatch)
    table = Table(shuffling, table.path, ["id"])
    loading.load_append_new(table, shuffling.range(10))
    loading.load_append_new(
        table, shuffling.range(60_000).selectExpr("least(id, 10) AS id")
    )
    assert "_salt" in plans["a [table]"][-1]
    assert table.read().count() == 60_000


@pytest.fixture
def hashed(spark):
    """Return a factory for range DataFrames with hashed keys.

    The session's broadcast threshold fits about 170 keys, or a Bloom filter of about 6,500.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    columns = (
        "sha(string(nullif(id, 1))) AS key",
        "int(id % 2) AS time",
        "string(id) AS payload",
    )
    return lambda start, stop: session.range(start, stop, 1, 2).selectExpr(*columns)


def test_new_rows_are_appended_without_a_shuffle(table, hashed, monkeypatch):
    plans = capture_table_write_plans(monkeypatch)["a [table]"]
    real_write = Table._write

    def capture_write(self, df, *args, **kwargs):
        plans.append(plan_of(df))
        real_write(self, df, *args, **kwargs)

    monkeypatch.setattr(Table, "_write", capture_write)
    table = Table(hashed(0, 0).sparkSession, table.path, table.keys)
    loading.load_append_new(table, hashed(0, 3000))
    loading.load_append_new(table, hashed(2950, 5000))
    assert {count_shuffles("key|payload", plan) for plan in plans} == {0}
    assert [load.kind for load in table.loads()] == ["replace", "append"]
    assert to_multiset(table.read()) == to_multiset(hashed(0, 5000))


@pytest.mark.parametrize("keys", [["key"], ["time", "key"]])
@pytest.mark.parametrize(("n_new", "gets_buckets"), [(1000, False), (2000, True)])
def test_saturated_bloom_filter_does_not_drop_new_rows(
    tmp_path, hashed, keys, n_new, gets_buckets
):
    stored_df = hashed(-3000, 5000)
    new_df = hashed(5000, 5000 + n_new)
    null_key_df = hashed(1, 2)
    new_df = new_df.union(hashed(5000, 5200))
    table = Table(stored_df.sparkSession, str(tmp_path), keys)
    loading.load_append_new(table, stored_df)
    loading.load_append_new(table, hashed(0, 5000).union(new_df))
    assert to_multiset(table.read()) == to_multiset(stored_df) + to_multiset(
        new_df
    ) + to_multiset(null_key_df)
    assert bool(table.loads()[-1].layout) == gets_buckets


def test_append_new_skips_existing_keys_after_compaction(table, rows, monkeypatch):
    monkeypatch.setattr(table_module, "COMPACT_AFTER", 2)
    for time in range(4):
        loading.load_append_new(
            table, rows(*[(str(n), time, "x") for n in range(time + 1)])
        )
    assert table.live_loads()[0].kind == "compact"
    assert collect_sorted(table.read(), "key", "time") == [
        (str(n), n) for n in range(4)
    ]


@pytest.mark.parametrize("mostly_newer", [False, True])
def test_upsert_latest_handles_duplicates_ties_and_nulls(table, rows, mostly_newer):
    unchanged = [
        ("ahead", 5, "x"),
        ("ahead", 1, "x"),
        ("tied", 1, None),
        ("dated", 0, "x"),
    ]
    unchanged += 2 * [("unmet", 1, "x"), (None, 1, "x")]
    superseded = [
        ("behind", 1, "x"),
        ("behind", 2, "x"),
        ("blank", None, None),
        ("text", 1, None),
    ]
    updates = [
        ("ahead", 3, "y"),
        ("tied", 1, None),
        ("dated", None, "y"),
        (None, 9, "y"),
    ]
    updates += [
        ("behind", 3, "y"),
        ("blank", None, ""),
        ("text", 1, ""),
        ("", 1, "y"),
        ("", 2, "y"),
    ]
    table.replace(rows(*unchanged, *superseded))
    load = partial(
        upsert_latest, table, keep_superseded=True, mostly_newer=mostly_newer
    )
    load(rows(*updates, *updates), label="offers")
    load(rows(*updates), label="again")
    load(rows(), label="empty")

    upserted = [
        ("", 2, "y", None),
        ("behind", 3, "y", (2, "x")),
        ("blank", None, "", (None, None)),
        ("text", 1, "", (1, None)),
    ]
    assert to_multiset(table.read_load("offers")) == Counter(upserted)
    assert table.read_load("again").isEmpty()
    assert to_multiset(table.read()) == Counter(
        [*upserted, *[(*row, None) for row in unchanged]]
    )


def test_single_pass_merge_shuffles_only_the_batch(spark, table, rows, monkeypatch):
    stored = [(str(key), 1, "stored") for key in range(40)]
    upsert_latest(table, rows(*stored))
    plans = capture_all_write_plans(monkeypatch)
    batch_df = spark.sql("SELECT true AS `is.new`, 2 AS time, '0' AS key FROM range(2)")
    batch_df = batch_df.union(rows(("0", 0, "")).selectExpr("false", "time", "key"))
    upsert_latest(table, batch_df, mostly_newer=True)
    assert count_scans("load_id=00000001", plans) == 1
    assert count_shuffles("payload", "".join(plans)) == 0
    assert [partition.load.number for partition in table.current_pieces()].count(2) == 1
    assert to_multiset(table.read()) == Counter(
        [("0", 2, None, True), *[(*r, None) for r in stored[1:]]]
    )


def test_single_pass_merge_rebuckets_table_first(spark, tmp_path, rows, monkeypatch):
    table = Table(spark, str(tmp_path), ["key"])
    upsert_latest(table, rows(*[(str(key), 1, "x") for key in range(40)]))
    monkeypatch.setattr(layout, "BUCKET_BYTES", 1)
    upsert_latest(table, rows(("0", 2, "x"), ("new", 2, "x")), mostly_newer=True)
    assert [load.kind for load in table.loads()] == ["replace", "compact", "upsert"]
    assert to_multiset(table.read().select("time")) == {(1,): 39, (2,): 2}
