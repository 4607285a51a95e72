"""Connected components of repositories linked by a shared value, such as an author or commit.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). The graph shrinks by a constant factor per step, whatever its shape,
so even a long chain takes a logarithmic number of steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from forgeboard.operators.joins import join_spread
from forgeboard.runtime.scratch import stash


def find_ecosystems(links: DataFrame) -> DataFrame:
    """Group repositories into ecosystems by shared authors, with repository and author counts."""
    return components(links, "author_login").selectExpr(
        "repo_id",
        "least_repo AS ecosystem_id",
        "repos AS ecosystem_repos",
        "connectors AS ecosystem_authors",
    )


def fork_families(commits: DataFrame) -> DataFrame:
    """Return the fork family of each repository that shares commits with another.

    A fork duplicates its upstream's history, so those commits count towards both scores.
    """
    repo_commits = (
        commits.where("repo_id IS NOT NULL").select("repo_id", "commit_sha").distinct()
    )
    shared_shas = stash(
        repo_commits.groupBy("commit_sha").count().where("count > 1").drop("count")
    )
    links = join_spread(repo_commits, shared_shas, ["commit_sha"])
    return components(links, "commit_sha").selectExpr(
        "repo_id",
        "least_repo AS family_id",
        "repos AS family_repos",
        "connectors AS family_shared_commits",
        "own_links AS shared_commits",
    )


def components(links: DataFrame, connector_col: str) -> DataFrame:
    """Compute connected components from distinct pairs of ``repo_id`` and ``connector_col``.

    Returns each repository's degree (``own_links``) along with its component's minimum
    ``repo_id`` (``least_repo``) and node counts (``repos`` and ``connectors``).
    """
    links = stash(links)
    # Represent each connector by its minimum repo_id and link its other repositories to that one.
    representatives = stash(
        links.groupBy(connector_col).agg(F.min("repo_id").alias("home"))
    )
    edges = join_spread(links, representatives, [connector_col]).selectExpr(
        "repo_id AS a", "home AS b"
    )

    repos = (
        links.selectExpr("repo_id", "false AS is_home")
        .union(representatives.selectExpr("home", "true"))
        .groupBy("repo_id")
        .agg(
            expr("count_if(NOT is_home) AS own_links"),
            expr("count_if(is_home) AS housed"),
        )
        .withColumn("component", col("repo_id"))
    )
    members = stash(apply_merge_steps(repos, "component", contract_edges(edges)))
    totals = members.groupBy("component").agg(
        expr("min(repo_id) AS least_repo"),
        expr("count(*) AS repos"),
        expr("sum(housed) AS connectors"),
    )
    return join_spread(members, totals, ["component"]).drop("housed", "component")


def contract_edges(edges: DataFrame) -> list[DataFrame]:
    """Contract the edges ``(a, b)`` until none remain, returning one merge mapping per step."""
    steps = []
    edges = stash(_canonicalize_edges(edges))
    while not edges.isEmpty():
        # Merge each node into the minimum of itself and its neighbours. Each ordering is used for
        # two steps, which collapses any star. The first is by node ID and the rest are random.
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, option)"
        )
        sort_key = f"xxhash64({len(steps) // 2}, option)" if len(steps) >= 2 else "0"
        representative = expr(f"min(struct({sort_key}, option)).option")
        merges = stash(
            candidates.groupBy("node").agg(representative.alias("merged_into"))
        )
        edges = stash(
            _canonicalize_edges(
                apply_merges(apply_merges(edges, "a", merges), "b", merges)
            )
        )
        steps.append(merges)
    return steps


def apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Remap the nodes in ``column`` using ``merges``, which maps ``node`` to ``merged_into``."""
    mapping = merges.selectExpr(f"node AS {column}", "merged_into AS new_name")
    joined = join_spread(df, mapping, [column], "left")
    return joined.withColumn(column, expr(f"coalesce(new_name, {column})")).drop(
        "new_name"
    )


def apply_merge_steps(
    df: DataFrame, column: str, steps: Sequence[DataFrame]
) -> DataFrame:
    """Run ``apply_merges`` for several steps, composing them backwards from the last (smallest).

    A node that is absent from one step must be absent from all later steps.
    """

    def compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
        return apply_merges(earlier, "merged_into", later)

    return (
        apply_merges(df, column, reduce(compose_merges, reversed(steps)))
        if steps
        else df
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
