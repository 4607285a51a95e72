"""Edge lists for the author-repository graph, keyed by name or by compact integer ID."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from forgeboard.functions.logins import is_named_person
from forgeboard.operators.joins import join_spread
from forgeboard.runtime.scratch import stash, materialize_with_metric
from forgeboard.runtime.session import run_concurrently

LINK_KEY = ("repo_id", "author_login")


class Network(NamedTuple):
    """A graph with integer node IDs, for algorithms that shuffle its links repeatedly.

    ``links`` holds the IDs ``repo`` and ``author``. ``repos`` holds ``repo``, its name ``repo_id``
    and its ``degree``. IDs increase in name order, so tie-breaking never depends on partitioning.
    """

    links: DataFrame
    repos: DataFrame
    link_count: int
    node_count: int


def by_people(commits: DataFrame) -> DataFrame:
    """Filter silver commits to those with a repository and a known human author.

    Bots and unknown authors would otherwise connect unrelated repositories.
    """
    return commits.where(f"repo_id IS NOT NULL AND {is_named_person('author_login')}")


def author_links(commits: DataFrame) -> DataFrame:
    return by_people(commits).select(*LINK_KEY).distinct()


def build_indexed_network(links: DataFrame) -> Network:
    named_links, link_count = materialize_with_metric(links)

    def assign_ids(name_col: str, id_col: str) -> tuple[DataFrame, int]:
        nodes = named_links.groupBy(name_col).count().orderBy(name_col)
        id_sql = f"monotonically_increasing_id() AS {id_col}"
        return materialize_with_metric(
            nodes.selectExpr(id_sql, name_col, "count AS degree")
        )

    jobs = [
        partial(assign_ids, "repo_id", "repo"),
        partial(assign_ids, "author_login", "author"),
    ]
    (repos, repo_count), (authors, author_count) = run_concurrently(
        links.sparkSession, jobs
    )
    joined = join_spread(named_links, repos.drop("degree"), ["repo_id"])
    joined = join_spread(joined, authors.drop("degree"), ["author_login"])
    indexed_links = stash(joined.select("repo", "author"))
    return Network(indexed_links, repos, link_count, repo_count + author_count)
