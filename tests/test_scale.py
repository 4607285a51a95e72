"""Test the query plan properties and runtime behavior that jobs need to scale on a cluster."""

import re
from types import SimpleNamespace

import pytest

from forgeboard.registry import discover_queries
from forgeboard.runtime.scratch import get_scratch_root
from forgeboard.runtime.session import broadcast_limit, run_concurrently
from tests.support import plan_of

QUERIES = discover_queries()

# Maximum number of shuffles allowed for each query.
EXPECTED_SHUFFLES = {
    "stg_repositories": 0,
    "stg_commits": 0,
    "stg_pull_requests": 0,
    "stg_issues": 0,
    "check_not_null": 0,
    "check_chronology": 0,
    "dim_repository": 1,
    "dim_contributor": 2,
    "fact_repo_activity": 2,
    "recent_activity": 3,
    "repo_metrics": 4,
    "audit_lost_updates": 2,
    "contributor_streaks": 2,
    "repository_change_log": 2,
    "activity_spikes": 3,
    "commit_rhythm": 3,
    "close_time_percentiles": 4,
    "contributor_concentration": 4,
    "contributor_retention": 4,
    "open_backlog": 4,
    "trailing_30d_activity": 4,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_query_is_distributed_and_within_shuffle_limit(shuffling, sample_dir, name):
    plan = plan_of(QUERIES[name](shuffling, sample_dir))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Broadcast|Python", plan)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        <= EXPECTED_SHUFFLES[name]
    )


def test_csv_records_join_headers_without_shuffle(spark, sample_dir):
    plan = plan_of(QUERIES["read_csv_family"](spark, sample_dir))
    assert len(re.findall(r"^\(\d+\) Scan csv", plan, re.MULTILINE)) == 1
    assert not re.search(r"\) Exchange|Python", plan)


def test_fact_table_scans_each_source_once_with_pruning_and_pushdown(spark, sample_dir):
    plan = plan_of(QUERIES["fact_repo_activity"](spark, sample_dir))
    schemas = re.findall("ReadSchema: (.*)", plan)
    assert len(schemas) == 3
    assert not any("message" in schema for schema in schemas)
    assert re.search(r"PushedFilters: .*IsNotNull\(sha\)", plan)


def make_fake_session(master, conf):
    """Return a fake SparkSession, since tests can't start a real cluster."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda root: setattr(
        context, "folder", f"{root}/application"
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_root_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_scratch_root(session) == "hdfs:///shared/application"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_fake_session(master, {}))


@pytest.mark.parametrize(
    ("setting", "size"), [("-1", -1), ("1024b", 1024), ("64MB", 64 * 2**20)]
)
def test_broadcast_limit_matches_session_threshold(shuffling, setting, size):
    shuffling.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
    assert broadcast_limit(shuffling) == size


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
