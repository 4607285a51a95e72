"""Test DataFrame operators against brute force and Spark's single-partition window functions."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, spark_partition_id

from forgeboard.operators.frames import create_local_df, union_all
from forgeboard.operators.joins import join_salted, join_spread, anti_join_known_keys
from forgeboard.operators.newest import (
    get_first_export_records,
    greatest_per_key,
    get_superseding_records,
)
from forgeboard.operators.ranking import (
    ntile_from_position,
    ntile_ranges,
    ntiles,
    with_position,
    with_rank,
)
from forgeboard.operators.timelines import (
    max_within_interval,
    with_islands,
    with_next_time,
)
from tests.support import to_multiset, collect_sorted, plan_of

EPOCH = datetime(1970, 1, 1)
HOUR = timedelta(hours=1)


@pytest.fixture
def tied(spark):
    """Return 1,000 rows in two teams, with a third of the rows tied at zero points."""
    return spark.range(1000).selectExpr(
        "string(id) AS name",
        "id % 2 AS team",
        "if(id % 3 = 0, 0, hash(id) % 20) AS points",
    )


def test_with_position_matches_row_number_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1000).selectExpr(
        "id", "id % 3 AS team", "hash(id) % 4 AS points"
    )
    team_window = Window.partitionBy("team")
    expected = df.select(
        "*",
        row_number().over(team_window.orderBy("points", "id")),
        count("*").over(team_window),
    )
    actual = with_position(df, ["points", "id"], ["team"])
    assert actual.select(spark_partition_id()).distinct().count() == 8
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("buckets", [2, 10, 100])
def test_ntile_from_position_matches_ntile_across_table_sizes(spark, buckets):
    df = spark.range(1, 230).selectExpr(
        "id AS total", "explode(sequence(1, id)) AS position"
    )
    ntile = F.ntile(buckets).over(Window.partitionBy("total").orderBy("position"))
    matches = df.select(
        (ntile_from_position("position", "total", buckets) == ntile).alias("same")
    )
    assert collect_sorted(matches.distinct()) == [(True,)]


def test_ntiles_matches_ntile_for_multiple_metrics(tied):
    metrics = {"up": col("points"), "down": -col("points")}
    ntile_cols = [
        F.ntile(7).over(Window.orderBy(metric, "name")) for metric in metrics.values()
    ]
    assert to_multiset(ntiles(tied, "name", metrics, 7)) == to_multiset(
        tied.select("name", *ntile_cols)
    )


def test_ntile_ranges_span_all_buckets_of_tied_rows(spark):
    df = create_local_df(
        spark, "name string, points int", list(zip("abcdef", [1, 5, 5, 5, 5, 9]))
    )
    ranges = ntile_ranges(df, "name", [col("points")], 3)
    assert collect_sorted(ranges, "name", "bucket", "lowest", "highest") == [
        ("a", 1, 1, 1),
        ("b", 1, 1, 3),
        ("c", 2, 1, 3),
        ("d", 2, 1, 3),
        ("e", 3, 1, 3),
        ("f", 3, 3, 3),
    ]


def test_ranks_leave_gaps_after_ties(tied):
    rank = F.rank().over(Window.partitionBy("team").orderBy(desc("points")))
    ranked = with_rank(tied, "points", "place", ["team"])
    assert to_multiset(ranked.select("name", "place")) == to_multiset(
        tied.select("name", rank)
    )


def test_greatest_per_key_keeps_whole_row_and_orders_nulls_lowest(spark):
    rows = [
        ("a", 1, "z", 9),
        ("a", 2, None, 8),
        ("a", 2, "", None),
        ("a", None, "z", 9),
    ]
    rows += [("b", None, None, None), (None, 5, "x", 1)]
    df = create_local_df(spark, "key string, time int, `a.b` string, n int", rows)
    latest = greatest_per_key(df, ["key"], ["time"], copies="count(*)")
    assert collect_sorted(latest) == [("a", 2, "", None, 4), ("b", None, None, None, 1)]


def test_first_export_takes_precedence_over_later_timestamps(spark):
    first_export = date(2024, 1, 31)
    second_export = date(2024, 2, 29)
    rows = [("a", 1, first_export), ("a", 2, first_export), ("a", 3, second_export)]
    df = create_local_df(spark, "key string, time int, export_date date", rows)
    assert collect_sorted(get_first_export_records(df, ["key"], ["time"])) == [
        ("a", 2, first_export)
    ]


def test_superseding_records_are_inserts_or_updates_with_previous_version(spark):
    schema = "key string, time int"
    stored = create_local_df(
        spark, schema, [("older", 1), ("same", 2), ("newer", 3), ("other", 1)]
    )
    batch = create_local_df(
        spark, schema, [(key, 2) for key in ("older", "same", "newer", "new")]
    )
    upserts = get_superseding_records(batch, stored, ["key"], ["time"])
    assert collect_sorted(upserts, "key", "superseded.time") == [
        ("new", None),
        ("older", 1),
    ]


@pytest.mark.parametrize("session", ["spark", "shuffling"])
def test_null_safe_join_is_opt_in(request, session):
    rows = [("a", 1), ("a", None), (None, None), ("b", 1)]
    df = create_local_df(
        request.getfixturevalue(session), "name string, number int", rows
    )
    batch = df.where("name IS DISTINCT FROM 'b'")
    keys = ["name", "number"]
    assert collect_sorted(join_spread(df, batch, keys, "left_semi")) == [("a", 1)]
    assert to_multiset(
        join_spread(df, batch, keys, "left_semi", match_nulls=True)
    ) == Counter(rows[:3])
    assert to_multiset(anti_join_known_keys(df.union(df), batch, keys)) == Counter(
        2 * rows[1:]
    )


@pytest.mark.parametrize(("batch_size", "broadcast"), [(100, True), (1000, False)])
def test_anti_join_broadcasts_keys_only_within_threshold(spark, batch_size, broadcast):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    df = session.range(100_000)
    batch = df.where(f"id < {batch_size}")
    unmatched = anti_join_known_keys(batch, batch.where("id < 10"), ["id"])
    assert ("BroadcastHashJoin LeftAnti" in plan_of(unmatched)) == broadcast
    assert unmatched.count() == batch_size - 10


def test_skewed_partition_is_split_when_lookup_is_grouped_by_join_key(shuffling):
    shuffling.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    shuffling.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    shuffling.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    shuffling.conf.set("spark.sql.shuffle.partitions", "40")
    df = shuffling.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    joined = join_spread(df, df.groupBy("key").count(), ["key"])
    partition_sizes = Counter(
        row[0] for row in joined.select(spark_partition_id(), "*").collect()
    )
    assert partition_sizes.total() == 90_000
    assert max(partition_sizes.values()) < 10_000


@pytest.mark.parametrize("how", ["inner", "left_anti"])
def test_salted_join_distributes_duplicate_rows_across_partitions(shuffling, how):
    shuffling.conf.set("spark.sql.adaptive.enabled", "false")
    shuffling.conf.set("spark.sql.shuffle.partitions", "40")
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    df = shuffling.range(0, 9000, 1, 30).selectExpr(key_expr)
    lookup = shuffling.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    joined = join_salted(df, lookup, ["key"], how, rows_per_salt=100)
    assert to_multiset(joined) == to_multiset(df.join(lookup, "key", how))
    assert max(to_multiset(joined.select(spark_partition_id())).values()) < 1000


def test_union_all_matches_columns_by_name(spark):
    dfs = [
        spark.sql(f"SELECT {columns}") for columns in ("1 a, 2 b", "3 b, 4 a", "5 c")
    ]
    assert collect_sorted(union_all(dfs)) == [
        (None, None, 5),
        (1, 2, None),
        (4, 3, None),
    ]


@pytest.fixture
def timeline():
    """Return rows with nullable values and distinct whole hours per key, spanning the epoch."""
    rng = random.Random(3)
    return [
        (key, EPOCH + hour * HOUR, rng.choice([None, *range(-3, 30)]))
        for key, size in (("dense", 200), ("sparse", 12), ("alone", 1))
        for hour in rng.sample(range(-200, 200), size)
    ]


def test_with_next_time_crosses_day_boundaries(spark, timeline):
    df = create_local_df(spark, "key string, time timestamp_ntz, value int", timeline)
    expected = [
        (
            key,
            time,
            value,
            min((t for k, t, _ in timeline if k == key and t > time), default=None),
        )
        for key, time, value in timeline
    ]
    assert to_multiset(with_next_time(df, ["key"], "time", "next")) == Counter(expected)


def test_max_within_interval_has_inclusive_bounds(spark, timeline):
    def compute_expected_max(key, time):
        window_values = [
            v for k, t, v in timeline if k == key and abs(t - time) <= 3 * HOUR
        ]
        return max(
            (value for value in window_values if value is not None), default=None
        )

    df = create_local_df(spark, "key string, time timestamp_ntz, value int", timeline)
    expected = [
        (key, time, compute_expected_max(key, time)) for key, time, _ in timeline
    ]
    assert to_multiset(
        max_within_interval(df, ["key"], "time", "value", 3 * HOUR)
    ) == Counter(expected)


def test_islands_merge_nested_intervals_and_intervals_at_max_gap(spark):
    hours = [(0, 10), (1, 2), (12, 13), (16, 16)]
    intervals = [
        ("k", EPOCH + start * HOUR, EPOCH + end * HOUR) for start, end in hours
    ]
    df = create_local_df(
        spark, "key string, start timestamp_ntz, end timestamp_ntz", intervals
    )
    islands = with_islands(df, ["key"], "start", "end", 2 * HOUR)
    assert [island for _, island in collect_sorted(islands, "start", "island")] == [
        0,
        0,
        0,
        1,
    ]
