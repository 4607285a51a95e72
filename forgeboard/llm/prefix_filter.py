"""Prefix filtering for exact similarity search among sets in dense regions of the LSH forest.

Shingles are ordered by ascending frequency. Two similar sets must share a shingle in their
prefixes, and its position bounds their overlap (Xiao, Wang, Lin and Yu, 2008). Boilerplate shared
by many documents sorts last, so it yields no candidates among documents with enough unique text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number, struct

from forgeboard.llm.shingles import may_be_similar, shingle_hashes
from forgeboard.operators.joins import join_spread
from forgeboard.runtime.scratch import Materializer

_ENTRIES_PER_SALT = 2000


def prefix_entries(
    sets: DataFrame, width: int, threshold_pct: int, keep: Materializer
) -> DataFrame:
    """Return one row for each ``shingle`` in each ``node``'s prefix.

    ``reach`` is the size of the largest set the node could be similar to if this is their first
    shared shingle. ``sets`` must contain each node's ``text``, ``size`` and ``parity``.
    """
    sets = keep(
        sets.select("node", "size", "parity", shingle_hashes(width).alias("shingles"))
    )
    postings = sets.selectExpr("node", "size", "explode(shingles) AS shingle")
    shared_shingles = postings.groupBy("shingle").count().where("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    return keep(
        join_spread(postings, shared_shingles, ["shingle"])
        .withColumn("overlap", row_number().over(frequency_window).cast("long"))
        .where(f"100 * overlap >= {threshold_pct}L * size")
        .withColumn(
            "reach", expr(f"{100 + threshold_pct} * overlap div {threshold_pct} - size")
        )
        .join(sets.select("node", "parity"), "node")
        .select("shingle", "node", "size", "reach", "parity")
    )


def build_pivot_pairs(entries: DataFrame, threshold_pct: int) -> DataFrame:
    """Return candidate pairs between each entry and its shingle's pivot.

    The pivot is the entry with the largest ``reach - size``. This connects nearly all of a large
    cluster with a linear number of comparisons.
    """
    fields = ("node", "size", "reach", "parity")
    pivot = F.min(struct(expr("size - reach"), *fields)).alias("b")
    pivots = entries.groupBy("shingle").agg(pivot)
    members = entries.select("shingle", struct(*fields).alias("a"))
    return _to_canonical_pairs(
        join_spread(
            members, pivots, ["shingle"], condition=_candidate_condition(threshold_pct)
        )
    )


def remaining_pairs(
    entries: DataFrame, threshold_pct: int, keep: Materializer
) -> DataFrame:
    """Return all candidate pairs whose entries are not yet in the same ``component``.

    A shingle's largest component is never self-joined. Only the entries outside it probe for
    matches, and the join is salted to limit skew.
    """
    buckets = (
        entries.groupBy("shingle", "component")
        .agg(
            *map(
                expr, ["count(*) AS count", "min(size) AS size", "max(reach) AS reach"]
            )
        )
        .groupBy("shingle")
        .agg(
            expr("count(*) AS n_components"),
            expr("max(struct(count, component)).component AS largest"),
            expr(f"ceil(sum(count) / {_ENTRIES_PER_SALT}) AS salts"),
            expr("min(size) AS least_size"),
            expr("max(reach) AS most_reach"),
        )
        .where("n_components > 1")
    )
    entry_expr = "struct(node, size, reach, parity, component) AS entry"
    candidates = keep(
        join_spread(entries, buckets, ["shingle"])
        .where("reach >= least_size AND size <= most_reach")
        .selectExpr("shingle", "salts", "component <> largest AS outside", entry_expr)
    )
    probes = candidates.where("outside").selectExpr(
        "shingle", "explode(sequence(0, salts - 1)) AS salt", "entry AS b"
    )
    salted_entries = candidates.selectExpr(
        "shingle", "pmod(xxhash64(entry.node), salts) AS salt", "entry AS a"
    )
    join_condition = (
        f"a.component <> b.component AND {_candidate_condition(threshold_pct)}"
    )
    return _to_canonical_pairs(
        join_spread(
            salted_entries, probes, ["shingle", "salt"], condition=join_condition
        )
    )


def _candidate_condition(threshold_pct: int) -> str:
    """Return a SQL predicate that holds for similar ``a`` and ``b`` at their first shared shingle."""
    size_filter = "a.size <= b.reach AND b.size <= a.reach"
    return f"a.node <> b.node AND {size_filter} AND {may_be_similar(threshold_pct)}"


def _to_canonical_pairs(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(
        "greatest(a.node, b.node) AS node", "least(a.node, b.node) AS other"
    )
