"""Near-duplicate detection: connected components of documents with similar shingle sets.

Documents with identical sets are first collapsed into one node. An LSH forest generates candidate
pairs, and every edge is verified on the full sets. Pairs are compared in three passes, each
skipping those already connected, so a group needs roughly one comparison per member:

1. each node and its nearest neighbours in the forest;
2. the remaining pairs from small buckets, and nodes in oversized buckets with their pivots;
3. any other pairs of nodes in oversized buckets that an exact filter can't prune.

An edge is therefore missed only if its sets share no bucket in any tree. With the default config,
that probability is 5 in a million at exactly 75% similarity, and under 1 in a billion from 84% up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first, struct

from forgeboard.llm.corpus import deduplicate_by_doc_id
from forgeboard.llm.lsh_forest import find_lsh_candidates
from forgeboard.llm.prefix_filter import (
    build_pivot_pairs,
    prefix_entries,
    remaining_pairs,
)
from forgeboard.llm.shingles import are_similar, may_be_similar, sketch
from forgeboard.network.components import contract_edges, apply_merge_steps
from forgeboard.operators.joins import join_salted, join_spread
from forgeboard.runtime.scratch import Materializer, stash, working_space


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: ``shingle_words`` is the shingle size, ``percent`` the Jaccard threshold."""

    shingle_words: int = 5
    percent: int = 75
    trees: int = 32
    leaf_size: int = 8

    def __post_init__(self):
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.trees) < 1:
            raise ValueError(
                "the percentage must be from 1 to 100, and words and trees positive"
            )
        if self.leaf_size < 2:
            raise ValueError("a leaf must hold a pair")


def near_duplicate_groups(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    A component's ID is its smallest integer document ID, and that document is kept. Null, empty and
    blank texts have no shingles and never match. Long texts are compared in full, and the threshold
    is inclusive. IDs are handled as in ``deduplicate_by_doc_id``. Other columns are ignored, and
    empty input yields no rows.
    """
    return _build_duplicate_groups(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), rule
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row that ``near_duplicate_groups`` keeps for each group, with all its columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = (
        _build_duplicate_groups(docs, rule)
        .where("NOT kept")
        .select("doc_id")
        .hint("shuffle_hash")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _build_duplicate_groups(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    texts = docs.selectExpr("bigint(doc_id) AS node", "text")
    with working_space(docs.sparkSession) as keep:
        sketched = texts.select(
            "node", sketch(rule.shingle_words, rule.trees).alias("sketch")
        )
        sketches = keep(sketched.selectExpr("node AS doc_id", "sketch.*"))
        sets = keep(
            sketches.where("size > 0")
            .groupBy("digest", "size")
            .agg(
                F.min("doc_id").alias("node"),
                *(first(name).alias(name) for name in ("signature", "parity")),
            )
        )
        candidates = keep(find_lsh_candidates(sets, rule.leaf_size, rule.percent))
        components = _find_components(candidates, sets, texts, rule, keep)
        min_nodes = components.groupBy("component").agg(F.min("node").alias("least"))
        labelled_sets = sets.join(
            join_spread(components, min_nodes, ["component"]), "node", "left"
        )
        component_ids = labelled_sets.selectExpr(
            "digest", "coalesce(least, node) AS name"
        )
        return stash(
            join_salted(sketches, component_ids, ["digest"], "left")
            .selectExpr(
                "doc_id", "size AS n_shingles", "coalesce(name, doc_id) AS component_id"
            )
            .withColumn("kept", expr("doc_id = component_id"))
        )


def _find_components(
    candidates: DataFrame,
    sets: DataFrame,
    all_texts: DataFrame,
    rule: SimilarityConfig,
    keep: Materializer,
) -> DataFrame:
    """Return a ``component`` label for each ``node`` that appears in a candidate pair."""
    endpoints = candidates.selectExpr("explode(array(node, other)) AS node").distinct()
    nodes = keep(
        sets.join(endpoints, "node").selectExpr(
            "node", "size", "parity", "node AS component"
        )
    )
    # Shuffle the full corpus once, without sorting; later passes shuffle only the candidate texts.
    texts = keep(all_texts.join(nodes.hint("shuffle_hash"), "node", "left_semi"))
    pairs = candidates.where("node <> other")

    nearest_pairs = (
        pairs.groupBy("node")
        .agg(expr("array(min(other), min(struct(-affinity, other)).other) AS others"))
        .selectExpr("node", "explode(array_distinct(others)) AS other")
    )
    nodes = _merge_similar_components(nodes, nearest_pairs, texts, rule, keep)

    exact_search_nodes = nodes.join(
        candidates.where("node = other"), "node", "left_semi"
    ).join(texts, "node")
    entries = prefix_entries(exact_search_nodes, rule.shingle_words, rule.percent, keep)
    likely_pairs = pairs.where("complete").select("node", "other")
    likely_pairs = likely_pairs.union(
        build_pivot_pairs(entries, rule.percent)
    ).distinct()
    nodes = _merge_similar_components(nodes, likely_pairs, texts, rule, keep)

    labelled_entries = entries.join(nodes.select("node", "component"), "node")
    unresolved_pairs = remaining_pairs(labelled_entries, rule.percent, keep).distinct()
    return _merge_similar_components(nodes, unresolved_pairs, texts, rule, keep).select(
        "node", "component"
    )


def _merge_similar_components(
    nodes: DataFrame,
    pairs: DataFrame,
    texts: DataFrame,
    rule: SimilarityConfig,
    keep: Materializer,
) -> DataFrame:
    """Compare pairs that span two components, and merge the components of each matching pair."""
    cross_component_pairs = keep(
        _join_pair_values(
            pairs, nodes.select("node", struct("component", "size", "parity"))
        )
        .where(f"a.component <> b.component AND {may_be_similar(rule.percent)}")
        .selectExpr(
            "node", "other", "struct(a.component AS a, b.component AS b) AS components"
        )
    )
    if cross_component_pairs.isEmpty():
        return nodes
    merges = contract_edges(
        _confirmed(cross_component_pairs, texts, rule).select("components.*")
    )
    return keep(apply_merge_steps(nodes, "component", merges)) if merges else nodes


def _confirmed(pairs: DataFrame, texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    is_similar = are_similar("a", "b", rule.shingle_words, rule.percent)
    return _join_pair_values(pairs, texts).where(is_similar).select(*pairs.columns)


def _join_pair_values(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join a (node, value) lookup to both nodes of each pair, adding columns ``a`` and ``b``."""
    pairs = join_spread(pairs, lookup.toDF("node", "a"), ["node"])
    return join_spread(pairs, lookup.toDF("other", "b"), ["other"])
