"""Community detection: find groups with many more internal links than expected by chance.

The objective is bipartite modularity (Barber, 2007). Label propagation (Barber and Clark, 2009)
finds small communities, which are merged while modularity improves (Liu and Murata, 2010). A final
propagation pass reassigns individual nodes. Every step is a join and an aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forgeboard.network.components import apply_merge_steps, apply_merges
from forgeboard.network.links import Network
from forgeboard.operators.joins import join_spread
from forgeboard.runtime.scratch import stash, materialize_with_metric


def detect_communities(
    network: Network, resolution: float = 1.0, tolerance: float = 0.005
) -> DataFrame:
    """Return each repository's community, identified by its minimum ``repo_id``, and its size.

    ``authors_inside`` counts the repository's ``authors`` who belong to the same community. A
    higher ``resolution`` gives smaller communities. Merging stops after the first step whose
    modularity gain is at most ``tolerance``.
    """
    links = network.links
    # Under the null model, nodes of degree a and b have a * b * null_factor expected links.
    null_factor = f"{resolution / max(network.link_count, 1)}D"
    repos = network.repos.selectExpr("repo", "repo AS community")
    authors = _assign_best_communities(links, repos, "repo", "author", null_factor)
    repos = _assign_best_communities(links, authors, "author", "repo", null_factor)

    edges = _with_communities(links, repos, authors).groupBy("source", "target")
    edges = stash(edges.agg(expr("count(*) AS weight")))
    steps = []
    while True:
        merges, gain = materialize_with_metric(
            _find_best_merges(edges, null_factor), "sum(gain)"
        )
        steps.append(merges)
        if gain <= tolerance * network.link_count:
            break
        remapped = apply_merges(apply_merges(edges, "source", merges), "target", merges)
        edges = stash(
            remapped.groupBy("source", "target").agg(expr("sum(weight) AS weight"))
        )

    repos = stash(apply_merge_steps(repos, "community", steps))
    authors = _assign_best_communities(links, repos, "repo", "author", null_factor)
    repos = _assign_best_communities(links, authors, "author", "repo", null_factor)
    return _summarize_communities(network, repos, authors)


def _assign_best_communities(
    links: DataFrame, labels: DataFrame, src_col: str, dst_col: str, null_factor: str
) -> DataFrame:
    """Assign each ``dst_col`` node to the community with the highest modularity gain.

    The ``labels`` of the ``src_col`` nodes are held fixed. Nodes on the same side don't affect
    each other's gain, so all can be updated at once without oscillating.
    """
    votes = join_spread(links, labels, [src_col]).groupBy(dst_col, "community").count()
    volumes = votes.groupBy("community").agg(expr("sum(count) AS volume"))
    degrees = links.groupBy(dst_col).agg(expr("count(*) AS degree"))
    candidates = join_spread(
        join_spread(votes, volumes, ["community"]), degrees, [dst_col]
    )
    best_sql = f"max(struct(count - {null_factor} * degree * volume, community)).community AS community"
    return stash(candidates.groupBy(dst_col).agg(expr(best_sql)))


def _with_communities(
    links: DataFrame, repos: DataFrame, authors: DataFrame
) -> DataFrame:
    """Add the community of each link's repository (``source``) and author (``target``)."""
    links = join_spread(links, repos.withColumnRenamed("community", "source"), ["repo"])
    return join_spread(
        links, authors.withColumnRenamed("community", "target"), ["author"]
    )


def _find_best_merges(edges: DataFrame, null_factor: str) -> DataFrame:
    """Return each community (``node``), its ``merged_into`` target (often itself) and the ``gain``.

    A community merges into its best candidate only if that candidate is larger and isn't merging
    into another, so merges form stars and never chains or cycles.
    """
    symmetric_edges_sql = (
        "stack(2, source, target, weight, 0L, target, source, 0L, weight)"
    )
    adjacency = edges.selectExpr(f"{symmetric_edges_sql} AS (node, other, out, back)")
    sizes = adjacency.groupBy("node").agg(
        expr("struct(sum(out) AS out, sum(back) AS back) AS own")
    )
    pairs = adjacency.where("node <> other").groupBy("node", "other")
    pairs = join_spread(pairs.agg(expr("sum(out + back) AS weight")), sizes, ["node"])
    pairs = join_spread(
        pairs, sizes.selectExpr("node AS other", "own AS theirs"), ["other"]
    )
    proposals = (
        pairs.selectExpr(
            "node",
            "other",
            f"weight - {null_factor} * own.out * theirs.back - {null_factor} * own.back * theirs.out AS gain",
            "sign(theirs.out + theirs.back - own.out - own.back) AS upward",
        )
        .where("gain > 0")
        .groupBy("node")
        .agg(expr("max(struct(gain, upward, other)) AS best"))
        .where("best.upward > 0 OR best.upward = 0 AND best.other > node")
        .selectExpr("node", "best.other", "best.gain")
    )
    accepted = join_spread(
        proposals, proposals.selectExpr("node AS other"), ["other"], "left_anti"
    )
    communities = sizes.join(accepted, "node", "left")
    return communities.selectExpr(
        "node", "coalesce(other, node) AS merged_into", "gain"
    )


def _summarize_communities(
    network: Network, repos: DataFrame, authors: DataFrame
) -> DataFrame:
    members = (
        _with_communities(network.links, repos, authors)
        .groupBy("repo", expr("source AS community"))
        .agg(
            expr("count(*) AS authors"),
            expr("count_if(source = target) AS authors_inside"),
        )
        .join(network.repos, "repo")
    )
    totals = (
        repos.join(network.repos, "repo")
        .unionByName(authors, allowMissingColumns=True)
        .groupBy("community")
        .agg(
            expr("min(repo_id) AS community_id"),
            expr("count(repo) AS community_repos"),
            expr("count(author) AS community_authors"),
        )
    )
    summary = join_spread(members, totals, ["community"])
    return summary.select("repo_id", *totals.columns[1:], "authors", "authors_inside")
