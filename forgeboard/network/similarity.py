"""Exact nearest neighbours of each repository by the Jaccard similarity of their author sets.

The self-join uses only authors with a bounded number of repositories. A *hub* is an author with
too many to enumerate every pair. Among repositories that share a given set of hubs, those with the
fewest authors are the most similar to any other, so only those few are needed as candidates and
the result stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from forgeboard.operators.frames import union_all
from forgeboard.operators.joins import join_spread
from forgeboard.runtime.scratch import stash, materialize_with_metric

HUB_SIZE = 64

# A repository with more hubs than this has too many hub combinations to enumerate.
_FEW_HUBS = 6

_PAIR = ("repo_id", "size", "related_repo_id", "related_size")
_AS_RELATED = ("repo_id AS related_repo_id", "size AS related_size")


def find_most_similar(
    links: DataFrame, top_k: int = 5, min_shared: int = 2, hub_size: int = HUB_SIZE
) -> DataFrame:
    """Return each repository's ``top_k`` neighbours that share at least ``min_shared`` authors.

    Authors with more than ``hub_size`` repositories are hubs. This affects only performance.
    """
    eligible_links = _with_count(links, "repo_id", "size").where(
        f"size >= {min_shared}"
    )
    links, hub_link_count = materialize_with_metric(
        _with_count(eligible_links, "author_login", "reach").where("reach > 1"),
        f"count_if(reach > {hub_size})",
    )
    non_hub_links = links.where(f"reach <= {hub_size}")
    related_links = non_hub_links.selectExpr("author_login", *_AS_RELATED)
    matches = non_hub_links.join(related_links, "author_login").select(*_PAIR)
    if hub_link_count:
        hubs = links.where(f"reach > {hub_size}").drop("reach")
        candidates = union_all(
            [matches, *_hub_candidates(hubs, top_k, min_shared, hub_size)]
        )
        matches = union_all(
            [matches, _shared_links(candidates.select(*_PAIR).distinct(), hubs)]
        )

    rank_window = Window.partitionBy("repo_id").orderBy(
        desc("similarity"), "related_repo_id"
    )
    return (
        matches.where("repo_id <> related_repo_id")
        .groupBy(*_PAIR)
        .agg(expr("count(*) AS shared_authors"))
        .where(f"shared_authors >= {min_shared}")
        .withColumn(
            "similarity",
            expr("shared_authors / (size + related_size - shared_authors)"),
        )
        .withColumn("position", F.row_number().over(rank_window))
        .where(f"position <= {top_k}")
        .withColumn("position", col("position").cast("bigint"))
        .select(
            "repo_id", "position", "related_repo_id", "shared_authors", "similarity"
        )
    )


def _hub_candidates(
    hubs: DataFrame, top_k: int, min_shared: int, limit: int
) -> list[DataFrame]:
    """Generate candidate pairs that cover every top-k neighbour sharing only hub authors.

    Repositories with few hubs are joined on their hub combinations, at a bounded cost each. The
    rest are joined on hubs that appear in at most ``limit`` hub sets. Those hubs are then dropped,
    leaving fewer for the next pass. The limit doubles on each pass, which guarantees termination.
    """
    candidates = []
    while True:
        # Identify each hub set (``team``) by a 128-bit digest, as it may be too large to collect.
        digest = ", ".join(
            f"bit_xor(xxhash64({seed}, author_login))" for seed in (1, 2)
        )
        repos = hubs.groupBy("repo_id", "size").agg(
            expr(f"concat_ws(':', {digest}) AS team"), expr("count(*) AS hubs")
        )
        repos = repos.where(f"hubs >= {min_shared}")
        repos, many_hub_repo_count = materialize_with_metric(
            repos.selectExpr("* EXCEPT (hubs)", f"hubs > {_FEW_HUBS} AS many"),
            "count_if(many)",
        )
        repo_hubs = join_spread(hubs, repos.drop("size"), ["repo_id"])
        candidates.append(
            _candidates_by_combination(repo_hubs.where("NOT many"), top_k, min_shared)
        )
        if not many_hub_repo_count:
            return candidates

        hub_sets = repo_hubs.select("team", "many", "author_login").distinct()
        hub_sets = stash(_with_count(hub_sets, "author_login", "teams"))
        candidates.append(
            _candidates_by_hub_set(hub_sets.where(f"teams <= {limit}"), repos, top_k)
        )
        remaining_hubs = (
            hub_sets.where(f"teams > {limit}").select("author_login").distinct()
        )
        hubs = join_spread(hubs, remaining_hubs, ["author_login"], "left_semi")
        limit *= 2


def _candidates_by_combination(
    hubs: DataFrame, top_k: int, min_shared: int
) -> DataFrame:
    """Pair each repository with the smallest repositories sharing each combination of its hubs."""
    subsets = (
        hubs.groupBy("repo_id", "size")
        .agg(expr("sort_array(collect_list(author_login)) AS hubs"))
        .selectExpr("*", "explode(sequence(1, shiftleft(1, size(hubs)) - 1)) AS chosen")
        .where(f"bit_count(chosen) >= {min_shared}")
        .selectExpr(
            "repo_id",
            "size",
            "filter(hubs, (hub, n) -> getbit(chosen, n) = 1) AS shared",
        )
    )
    return join_spread(
        subsets, _smallest_per_group(subsets, "shared", top_k), ["shared"]
    ).select(*_PAIR)


def _candidates_by_hub_set(
    hub_sets: DataFrame, repos: DataFrame, top_k: int
) -> DataFrame:
    """Pair each repository with the smallest repositories of every overlapping hub set.

    Only pairs of hub sets in which at least one is flagged ``many`` are considered.
    """
    other_sets = hub_sets.selectExpr("author_login", "team AS rival")
    overlaps = hub_sets.where("many").join(other_sets, "author_login")
    set_pairs = overlaps.selectExpr(
        "stack(2, team, rival, rival, team) AS (own, team)"
    ).distinct()
    candidates = join_spread(
        set_pairs, _smallest_per_group(repos, "team", top_k), ["team"]
    ).drop("team")
    return join_spread(
        repos, candidates.withColumnRenamed("own", "team"), ["team"]
    ).select(*_PAIR)


def _smallest_per_group(repos: DataFrame, group_col: str, top_k: int) -> DataFrame:
    """Return the ``top_k + 1`` smallest repositories per group, since one may be a self-match."""
    row_number = F.row_number().over(
        Window.partitionBy(group_col).orderBy("size", "repo_id")
    )
    smallest = repos.withColumn("place", row_number).where(f"place <= {top_k + 1}")
    return smallest.selectExpr(group_col, *_AS_RELATED)


def _shared_links(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per pair and shared author in ``links``, joining the smaller side first."""
    ordered_pairs = pairs.selectExpr(
        "*",
        "if(size <= related_size, repo_id, related_repo_id) AS smaller",
        "if(size <= related_size, related_repo_id, repo_id) AS larger",
    )
    probes = join_spread(
        ordered_pairs,
        links.selectExpr("repo_id AS smaller", "author_login"),
        ["smaller"],
    )
    lookup = links.selectExpr("repo_id AS larger", "author_login")
    return join_spread(probes, lookup, ["larger", "author_login"], "left_semi").select(
        *_PAIR
    )


def _with_count(df: DataFrame, key: str, name: str) -> DataFrame:
    return join_spread(df, df.groupBy(key).agg(expr(f"count(*) AS {name}")), [key])
