"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts all signatures starting from one band. Sets that match on that band form a bucket.
Each bucket is split on longer prefixes until its leaves are small, which bounds the number of
candidates per set regardless of how many similar sets exist.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, posexplode

from forgeboard.llm.shingles import DIGITS_PER_BAND

MIN_DEPTH = DIGITS_PER_BAND
MAX_DEPTH = 2 * DIGITS_PER_BAND

_ROWS_PER_CHUNK = 500_000


def find_lsh_candidates(sets: DataFrame, leaf_size: int, percent: int) -> DataFrame:
    """Return pairs of ``node`` and a smaller ``other``, given ``node``, ``size``, ``signature``.

    ``affinity`` is the sum of the pair's common prefix lengths across trees. A pair is ``complete``
    if it comes from a bucket in which all pairs were enumerated. All other buckets are treated as
    oversized: each of their sets is emitted as a self-pair to flag it for an exact search.
    """
    next_band = expr("signature[(tree + 1) % size(signature)] AS branch")
    sort_keys = ("tree", "root", "branch", "node")
    entries = (
        sets.select(
            "node", "size", "signature", posexplode("signature").alias("tree", "root")
        )
        .select("tree", "root", next_band, "node", "size")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )

    def find_partition_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches):
            columns = {name: chunk[name].to_numpy() for name in chunk.column_names}
            yield from _find_chunk_candidates(
                **columns, leaf_size=leaf_size, percent=percent
            )

    return (
        entries.mapInArrow(
            find_partition_candidates,
            "node long, other long, depth long, complete boolean",
        )
        .groupBy("node", "other")
        .agg(F.sum("depth").alias("affinity"), bool_or("complete").alias("complete"))
    )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _ROWS_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _find_chunk_candidates(
    tree: np.ndarray,
    root: np.ndarray,
    branch: np.ndarray,
    node: np.ndarray,
    size: np.ndarray,
    leaf_size: int,
    percent: int,
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs from one chunk of sorted tree entries."""
    # Compute each entry's common prefix length with the previous entry; 0 starts a new bucket.
    diff_bits = (branch[1:] ^ branch[:-1]).view(np.uint64)
    branch_prefix_len = sum(
        diff_bits >> np.uint64(16 * digit) == 0 for digit in range(DIGITS_PER_BAND)
    )
    same_bucket = (tree[1:] == tree[:-1]) & (root[1:] == root[:-1])
    prefix_len = np.append(0, np.where(same_bucket, MIN_DEPTH + branch_prefix_len, 0))

    depth = np.full(len(node), MIN_DEPTH)
    for level in range(MIN_DEPTH, MAX_DEPTH):
        subtree = np.cumsum(prefix_len < level)
        depth += np.bincount(subtree)[subtree] > leaf_size
    bucket = np.cumsum(prefix_len == 0) - 1
    # The first and last buckets may continue in another chunk, so treat them as oversized.
    is_oversized = (depth > MIN_DEPTH) | (bucket == 0) | (bucket == bucket[-1])

    def build_pairs(
        left: np.ndarray, right: np.ndarray, pair_depth: np.ndarray
    ) -> pa.RecordBatch:
        sizes = np.sort([size[left], size[right]], axis=0)
        return pa.record_batch(
            {
                "node": np.maximum(node[left], node[right]),
                "other": np.minimum(node[left], node[right]),
                "depth": pair_depth,
                "complete": ~is_oversized[left],
            }
        ).filter(pa.array(100 * sizes[0] >= percent * sizes[1]))

    # Pair each entry with its predecessor in the bucket and with earlier entries in its leaf.
    indices = np.flatnonzero(prefix_len)
    pair_depth = prefix_len[indices]
    for distance in range(1, leaf_size):
        yield build_pairs(indices, indices - distance, pair_depth)
        pair_depth = np.minimum(pair_depth, prefix_len[indices - distance])
        in_leaf = pair_depth >= depth[indices]
        indices, pair_depth = indices[in_leaf], pair_depth[in_leaf]

    # Also pair with the bucket's smallest node, to keep paths short in large components.
    members = np.flatnonzero(is_oversized)
    by_node = members[np.lexsort((node[members], bucket[members]))]
    min_node_indices = by_node[np.searchsorted(bucket[by_node], bucket[members])]
    yield build_pairs(members, min_node_indices, np.full(len(members), MIN_DEPTH))
    yield build_pairs(members, members, depth[members])
