"""SimHash fingerprinting and Hamming distance search using only DataFrame operations.

The fingerprint follows Charikar (2002); the permuted block tables follow Manku, Jain and
Das Sarma (2007).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bit_count,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    lower,
    lpad,
    posexplode,
    split,
    struct,
    transform,
)

from forgeboard.llm.corpus import WHITESPACE_PATTERN, text_or_empty
from forgeboard.operators.frames import quoted, union_all
from forgeboard.operators.joins import join_salted, join_spread
from forgeboard.runtime.scratch import stash, materialize_with_metric

BITS = 64

# Longer words are rarer, so length is a proxy for IDF and no corpus statistics are needed.
_MAX_WEIGHT = 16


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keys`` and a 64-bit SimHash ``fingerprint`` of each full text.

    Each distinct lowercased word votes on every bit with its hash, weighted by word length. Ties
    resolve to 0, so null, empty and blank texts have fingerprint 0. Votes are aggregated across
    rows with equal keys, including null keys, so duplicating a row has no effect. Other columns are
    ignored. Votes are aggregated map-side; only the sums are shuffled.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    terms = array_distinct(split(lower(text_or_empty()), f"{WHITESPACE_PATTERN}+"))
    votes = docs.select(*map(quoted, keys), explode(terms)).toDF(*key_aliases, "term")
    votes = votes.selectExpr(
        *key_aliases,
        "xxhash64(term) AS hash",
        f"least(length(term), {_MAX_WEIGHT}) AS weight",
    )
    # Each sum packs the counters for two bits into the 32-bit halves of a long. A text's total
    # weight is at most its length, which is under 2^31, so neither half overflows.
    half = BITS // 2
    packed_sums = [
        expr(
            f"sum((shiftright(hash, {bit}) & {1 << half | 1}) * weight) AS votes_{bit}"
        )
        for bit in range(half)
    ]
    bit_votes = [f"votes_{bit} & {(1 << half) - 1}" for bit in range(half)]
    bit_votes += [f"shiftright(votes_{bit}, {half})" for bit in range(half)]
    fingerprint = f"""aggregate(array({", ".join(reversed(bit_votes))}), 0L,
                               (bits, aye) -> shiftleft(bits, 1) | if(2 * aye > weight, 1L, 0L))"""
    return (
        votes.groupBy(*key_aliases)
        .agg(F.sum("weight").alias("weight"), *packed_sums)
        .selectExpr(*key_aliases, fingerprint)
        .toDF(*keys, "fingerprint")
    )


def hamming_similarity(left_col: str, right_col: str) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - bit_count(col(left_col).bitwiseXOR(col(right_col))) / BITS


def as_hex(fingerprint_col: str) -> Column:
    return lower(lpad(F.hex(fingerprint_col), BITS // 4, "0"))


def find_near_pairs(
    fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6, bucket_size: int = 256
) -> DataFrame:
    """Return each pair of distinct fingerprints within ``radius`` bits once, with its ``distance``.

    Identical fingerprints are grouped first. Each pair has the smaller ``fingerprint`` and its
    document count ``n_docs``, and likewise ``other`` and ``other_docs``. Join on the fingerprint
    to recover the documents.

    Fingerprints are split into ``n_blocks`` blocks, and a near pair differs in at most ``radius``
    of them. There is one table per combination of matching blocks, keyed on those blocks. More
    blocks mean more tables but fewer random collisions. Buckets larger than ``bucket_size`` are
    split recursively on the bits outside their key, which bounds comparisons without losing pairs.
    """
    masks = _table_masks(radius, n_blocks)
    limit = max(bucket_size, 2**radius)
    grouped = fingerprints.where("fingerprint IS NOT NULL").groupBy("fingerprint")
    entries = stash(grouped.agg(count("*").alias("n_docs")))
    entries = entries.select("*", posexplode(masks).alias("choice", "mask"))
    bucket_keys = ["choice", "mask", "prefix"]
    levels = []
    while True:
        entries = entries.withColumn("prefix", expr("fingerprint & mask"))
        shared_buckets = entries.groupBy(*bucket_keys).count().where("count > 1")
        candidates, n_oversized = materialize_with_metric(
            join_spread(entries, shared_buckets, bucket_keys),
            f"count_if(count > {limit})",
        )
        levels.append(candidates.where(f"count <= {limit}"))
        if not n_oversized:
            break
        oversized = candidates.where(f"count > {limit}").drop("count", "prefix")
        entries = oversized.withColumn(
            "mask", explode(_extend_masks(radius))
        ).distinct()

    def is_near_pair(other: Column) -> Column:
        fingerprint = col("fingerprint")
        diff_bits = fingerprint.bitwiseXOR(other["fingerprint"])
        table_matches = transform(masks, lambda mask: diff_bits.bitwiseAND(mask) == 0)
        in_first_table = array_position(table_matches, True) == col("choice") + 1
        return (
            (fingerprint < other["fingerprint"])
            & (bit_count(diff_bits) <= radius)
            & in_first_table
        )

    return (
        union_all(levels)
        .groupBy(*bucket_keys)
        .agg(collect_set(struct("fingerprint", "n_docs")).alias("members"))
        .select("choice", "members", inline("members"))
        .select(
            "fingerprint",
            "n_docs",
            explode(F.filter("members", is_near_pair)).alias("close"),
        )
        .selectExpr(
            "fingerprint",
            "n_docs",
            "close.fingerprint AS other",
            "close.n_docs AS other_docs",
            "bit_count(fingerprint ^ close.fingerprint) AS distance",
        )
        .distinct()
    )


def with_near_counts(
    fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6
) -> DataFrame:
    """Add or replace ``n_near``, the number of other rows with a fingerprint within ``radius`` bits.

    Null fingerprints get a null count. Materialize ``fingerprints`` first, as it is read repeatedly.
    """
    symmetric_pairs_expr = (
        "stack(2, fingerprint, other_docs, other, n_docs) AS (fingerprint, n_docs)"
    )
    counts = (
        find_near_pairs(fingerprints, radius, n_blocks)
        .selectExpr(symmetric_pairs_expr)
        .union(fingerprints.selectExpr("fingerprint", "1L"))
        .groupBy("fingerprint")
        .agg(expr("sum(n_docs) - 1 AS n_near"))
    )
    rows = fingerprints.drop("n_near").select("fingerprint", struct("*").alias("row"))
    return join_salted(rows, counts, ["fingerprint"], "left").select("row.*", "n_near")


def _table_masks(radius: int, n_blocks: int) -> Column:
    if not 0 <= radius < n_blocks <= BITS:
        raise ValueError(f"the blocks must be more than the radius, and at most {BITS}")
    offsets = [BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in zip(offsets, offsets[1:])]
    masks = [
        sum(key_blocks) for key_blocks in combinations(block_masks, n_blocks - radius)
    ]
    signed_masks = [mask - (mask >> (BITS - 1) << BITS) for mask in masks]
    return array(*(lit(mask).cast("long") for mask in signed_masks))


def _extend_masks(radius: int) -> Column:
    """Split the unset bits of ``mask`` into ``radius`` + 1 groups and extend the mask with each.

    A near pair in the bucket always matches on at least one of the extended masks.
    """
    unset_bits = "filter(sequence(0, 63), bit -> getbit(mask, bit) = 0)"
    group_bits = f"filter({unset_bits}, (bit, nth) -> nth % {radius + 1} = share)"
    extended_mask = (
        f"aggregate({group_bits}, mask, (bits, bit) -> bits | shiftleft(1L, bit))"
    )
    return expr(f"transform(sequence(0, {radius}), share -> {extended_mask})")
