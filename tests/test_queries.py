"""Test registered queries against their reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from forgeboard.registry import discover_queries
from tests.support import assert_matches_sql

QUERIES = discover_queries()


def get_reference_sql(name):
    module = QUERIES[name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
CASES = [(name, data) for data in ("sample", "awkward") for name in QUERIES_WITH_SQL]
CASES += [(name, "empty") for name in QUERIES]


def check(spark, folders, name, data):
    session = spark.newSession()
    data_dir = folders[data]
    if data == "awkward":
        # Disable automatic broadcast joins to exercise the plans used for large tables.
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = QUERIES[name](session, data_dir)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result, get_reference_sql(name), data_dir)
    else:
        assert result.collect() == []


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected cases concurrently, since a single case would leave most cores idle."""
    folders = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(check, spark, folders, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_reference_sql(checks, name, data):
    checks[name, data].result()


def test_only_approximate_and_ml_queries_lack_reference_sql():
    for name in set(QUERIES) - set(QUERIES_WITH_SQL):
        is_ml_query = QUERIES[name].__module__.startswith("forgeboard.learning")
        assert (
            is_ml_query
            or name.startswith("approx_")
            or name == "repository_communities"
        )
