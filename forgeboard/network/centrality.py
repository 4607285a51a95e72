"""Repository centrality measures: PageRank and k-core."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from forgeboard.network.links import Network
from forgeboard.operators.joins import join_spread
from forgeboard.runtime.scratch import stash, working_space

_ITERATIONS_PER_PLAN = 5


def pagerank(
    network: Network, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each repository's PageRank among all repositories and authors, as ``influence``.

    The graph is bipartite, so repository ranks depend only on author ranks and vice versa. Only
    one side's ranks per iteration affect the result, so only that side is computed.
    """
    uniform_rank = 1 / max(network.node_count, 1)
    src_col, dst_col = ("author", "repo") if iterations % 2 else ("repo", "author")
    degree = expr("count(*) AS degree")
    rank = (F.sum("share") * damping + (1 - damping) * uniform_rank).alias("value")
    nodes = network.links.groupBy(src_col).agg(degree, lit(uniform_rank).alias("value"))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            nodes = stash(nodes)
        contribs = nodes.selectExpr(src_col, "value / degree AS share")
        nodes = (
            join_spread(network.links, contribs, [src_col])
            .groupBy(dst_col)
            .agg(degree, rank)
        )
        src_col, dst_col = dst_col, src_col
    repo_ranks = nodes.join(network.repos.drop("degree"), "repo")
    return repo_ranks.selectExpr("repo_id", "degree AS authors", "value AS influence")


def k_core(links: DataFrame, k: int = 3) -> DataFrame:
    """Return the repositories in the k-core, with their core and total author counts.

    Nodes with degree below ``k`` are removed repeatedly until none remain. The edges are
    materialized once: each iteration only decrements the degrees of the remaining nodes.
    """
    repo = "'r' || repo_id"
    author = "'a' || author_login"
    symmetric_edges_sql = (
        f"stack(2, {repo}, {author}, {author}, {repo}) AS (node, neighbour)"
    )
    with working_space(links.sparkSession) as materialize:
        edges = materialize(links.selectExpr(symmetric_edges_sql))
        nodes = materialize(edges.groupBy("node").agg(expr("count(*) AS degree")))
        nodes = nodes.withColumn("at_first", col("degree"))
        while not (pruned := nodes.where(f"degree < {k}").select("node")).isEmpty():
            decrements = (
                join_spread(edges, pruned, ["node"])
                .groupBy(expr("neighbour AS node"))
                .count()
            )
            remaining = nodes.where(f"degree >= {k}").join(decrements, "node", "left")
            degree_sql = "degree - zeroifnull(count) AS degree"
            nodes = materialize(remaining.selectExpr("node", degree_sql, "at_first"))
        repos = nodes.where("startswith(node, 'r')")
        columns = (
            "substr(node, 2) AS repo_id",
            "degree AS core_authors",
            "at_first AS authors",
        )
        return stash(repos.selectExpr(*columns))
