"""Pack documents into training sequences with bulk-synchronous best-fit bin packing.

Each iteration range-sorts the pending chunks and the gaps (free space) in open sequences by size,
descending. Gaps and chunks are then matched like parentheses: each chunk takes the smallest unused
gap that fits it, and the higher-ranked chunk has priority when two compete for a gap. Nesting depth
is a running sum, so all partitions are matched in parallel. The gaps are then updated, and
unmatched chunks carry over to the next iteration. Typical corpora need about ten iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from forgeboard.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_by_bytes,
)
from forgeboard.llm.corpus import text_or_empty
from forgeboard.llm.tokenizing import ENCODING_SLICE_BYTES, Vocabulary
from forgeboard.operators.frames import create_empty_df, union_all
from forgeboard.runtime.scratch import Materializer, stash, working_space
from forgeboard.runtime.session import distribute_package
from forgeboard.storage.layout import materialize_bucketed

_PIECES = "doc_id long, piece int, start long, length long, ids binary"
# Rows per block when joining assignments back. A power of two, so it divides each task's first ID.
BLOCK_ROWS = 2**13


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Each output row has ``doc_id``, a zero-based ``piece`` index, its ``start`` offset in the
    document, its ``length`` and its token ``ids`` as little-endian uint32. A null or empty text
    yields only ``end_id``. Every input row is treated as a document, including duplicates and rows
    with a null ID, since a mix may repeat documents. Other columns are ignored.
    """

    def encode_chunks(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, doc_offsets = vocabulary.encode(batch["text"], end_id)
        first_chunk_indices = lengths_to_offsets(-(-np.diff(doc_offsets) // capacity))
        doc_index = offsets_to_segment_ids(first_chunk_indices)
        chunk_index = np.arange(len(doc_index)) - first_chunk_indices[doc_index]
        chunk_offsets = np.append(
            doc_offsets[doc_index] + chunk_index * capacity, len(token_ids)
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": chunk_index.astype(np.int32),
                "start": chunk_index * capacity,
                "length": np.diff(chunk_offsets),
                "ids": binary_array(token_ids, chunk_offsets),
            }
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], ENCODING_SLICE_BYTES):
                yield encode_chunks(batch[row_slice])

    distribute_package(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(tokenize_partition, _PIECES)


def pack_best_fit(chunks: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Those two columns are overwritten and all others preserved. Duplicate rows are packed
    separately. Rows with a null or non-positive length get nulls; a length over ``capacity`` raises
    ``ValueError``. Iterations process only lengths and IDs, and only counts per length are
    collected. Full rows are written once and never shuffled: assignments are joined back to them.
    """
    spark = chunks.sparkSession
    row = struct("*").alias("row")
    block = expr(f"id div {BLOCK_ROWS} AS block")
    indexed = chunks.select(row, monotonically_increasing_id().alias("id"))
    indexed = materialize_bucketed(indexed.select("*", block), "block")
    state = indexed.selectExpr("false AS is_gap", "bigint(row.length) AS size", "id")
    skipped_ids = state.where("size IS NULL OR size < 1").select("id")
    state = state.where("size > 0")
    assignment_dfs = [create_empty_df(spark, "id long, size long, sequence_id long")]
    n_sequences = 0

    with working_space(spark) as keep:
        pending_counts, gap_counts = _counts_by_size(state, capacity)
        while pending_counts.any():
            n_new = _min_new_sequences(pending_counts, gap_counts)
            new_sequences = spark.range(n_sequences, n_sequences + n_new)
            n_sequences += n_new
            state = state.union(
                new_sequences.selectExpr("true", f"bigint({capacity})", "id")
            )
            matches = keep(
                _match_pieces_to_gaps(
                    _split_gaps_into_slots(state, pending_counts), keep
                )
            )
            assigned_chunks = matches.where("NOT is_gap AND sequence_id IS NOT NULL")
            assignment_dfs.append(assigned_chunks.drop("is_gap"))
            state = keep(_next_packing_state(matches))
            pending_counts, gap_counts = _counts_by_size(state, capacity)

        # Window partitions are bounded: a sequence holds at most ``capacity`` chunks.
        end_offset = F.sum("size").over(
            Window.partitionBy("sequence_id").orderBy(desc("size"), "id")
        )
        offset = (end_offset - col("size")).alias("offset")
        assignments = stash(
            union_all(assignment_dfs).select("id", "sequence_id", offset)
        )

    sorted_assignments = sort_array(collect_list(struct(*assignments.columns))).alias(
        "places"
    )
    blocks = (
        union_all([assignments, skipped_ids]).groupBy(block).agg(sorted_assignments)
    )
    assignment = expr(f"places[int(id % {BLOCK_ROWS})]")
    result = col("row").withField("sequence_id", assignment["sequence_id"])
    result = result.withField("offset", assignment["offset"]).alias("row")
    return (
        indexed.join(blocks.hint("shuffle_hash"), "block")
        .select(result)
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and per-chunk ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks)
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces.ids, X'', (head, tail) -> concat(head, tail)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.`offset` AS offsets",
        )
    )


def _counts_by_size(state: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Count the pending chunks and open gaps of each size up to ``capacity``."""
    counts = np.zeros((2, capacity + 1), np.int64)
    by_size = state.groupBy("is_gap", least("size", lit(capacity + 1))).count()
    for is_gap, size, count in by_size.collect():
        if size > capacity:
            raise ValueError(
                f"{count} pieces are longer than the capacity of {capacity}"
            )
        counts[int(is_gap), size] = count
    return counts[0], counts[1]


def _min_new_sequences(pending_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed to pack the longer pending chunks.

    For each length, chunks at least that long must fit into gaps at least that large, by both token
    count and chunk count. This guarantees a gap for the longest chunk in every iteration. Chunks up
    to a third of its length don't open sequences yet, as they are better used to fill gaps.
    """
    capacity = len(pending_counts) - 1
    sizes = np.arange(len(pending_counts))
    pending_counts = np.where(
        3 * sizes > np.flatnonzero(pending_counts)[-1], pending_counts, 0
    )

    def reverse_cumsum(counts: np.ndarray) -> np.ndarray:
        return np.cumsum(counts[::-1])[::-1]

    chunks_at_least = reverse_cumsum(pending_counts)
    gaps_at_least = reverse_cumsum(gap_counts)
    token_bound = -(
        -reverse_cumsum((pending_counts - gap_counts) * sizes).max() // capacity
    )
    count_bounds = (
        -(
            (gaps_at_least[length::length].sum() - chunks_at_least[length])
            // (capacity // length)
        )
        for length in np.flatnonzero(pending_counts)
    )
    return int(max(0, token_bound, *count_bounds))


def _split_gaps_into_slots(state: DataFrame, pending_counts: np.ndarray) -> DataFrame:
    """Drop gaps too small for any chunk, and split those that fit the longest chunk several times.

    A gap accepts one chunk per iteration, so short chunks would otherwise need thousands of
    iterations.
    """
    shortest, longest = np.flatnonzero(pending_counts)[[0, -1]]
    n_extra_slots = f"greatest(size div {longest} - 1, 0)"
    remainder = f"size - {n_extra_slots} * {longest}"
    slots = f"array_append(array_repeat(bigint({longest}), int({n_extra_slots})), {remainder})"
    usable = state.where(f"size >= {shortest}")
    return usable.selectExpr("is_gap", f"explode({slots}) AS size", "id")


def _match_pieces_to_gaps(entries: DataFrame, keep: Materializer) -> DataFrame:
    """Add ``sequence_id``: a gap's own ID, the matched gap's ID for a chunk, or null if unmatched."""
    sort_keys = (desc("size"), desc("is_gap"), "id")
    # Range boundaries are sampled, so materialize the sort before counting rows per partition.
    ranked = keep(
        entries.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*", "spark_partition_id() AS part", "monotonically_increasing_id() AS rank"
        )
    )
    # A run has one size and entry type, so there are at most two per size plus one per partition.
    run_keys = ["part", "size", "is_gap"]
    depth_delta = expr("if(is_gap, entries, -entries)")
    runs = (
        ranked.groupBy(*run_keys)
        .agg(F.count("*").alias("entries"), F.min("rank").alias("first_rank"))
        .withColumn(
            "depth", F.sum(depth_delta).over(Window.orderBy("first_rank")) - depth_delta
        )
    )
    level = expr("if(is_gap, depth + 1 + rank - first_rank, depth - rank + first_rank)")
    # Gaps and chunks alternate within a nesting level, with at most one entry per size and type.
    matched_gap_id = lag(expr("if(is_gap, id, null)")).over(
        Window.partitionBy(level).orderBy("rank")
    )
    sequence_id = (
        when(col("is_gap"), col("id")).otherwise(matched_gap_id).alias("sequence_id")
    )
    return ranked.join(broadcast(runs), run_keys).select(
        "is_gap", "size", "id", sequence_id
    )


def _next_packing_state(matches: DataFrame) -> DataFrame:
    """Return the unmatched chunks and each sequence's remaining free space."""
    free_space = expr("sum(if(is_gap, size, -size)) AS size")
    gaps = (
        matches.where("sequence_id IS NOT NULL").groupBy("sequence_id").agg(free_space)
    )
    unmatched = matches.where("sequence_id IS NULL").drop("sequence_id")
    return unmatched.union(
        gaps.where("size > 0").selectExpr("true", "size", "sequence_id")
    )
