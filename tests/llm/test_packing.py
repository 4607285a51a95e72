"""Tests for packing against sequential best-fit decreasing, and the text-to-sequence round trip."""

import random
import zlib
from bisect import bisect_left, insort
from collections import Counter

import pytest

from forgeboard.llm import packing, queries, recipe
from forgeboard.llm.corpus import read_table
from forgeboard.llm.packing import assemble_sequences, pack_best_fit, tokenize_and_chunk
from forgeboard.llm.tokenizing import Vocabulary
from forgeboard.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    pack_token_ids,
    documents,
    generate_prose,
    token_ids,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_sorted, plan_of, count_shuffles

WORD_VOCABULARY = recipe.PACKING_VOCABULARY


def split_into_chunks(doc_id, text, capacity):
    ids = [*token_ids(WORD_VOCABULARY, text), 1]
    for chunk_index, start in enumerate(range(0, len(ids), capacity)):
        chunk = ids[start : start + capacity]
        yield doc_id, chunk_index, start, len(chunk), pack_token_ids(chunk)


def count_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(packed_df, capacity):
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def pack_lengths(spark, lengths, capacity):
    return pack_best_fit(
        create_local_df(spark, "length long", [(length,) for length in lengths]),
        capacity,
    )


def test_sample_chunks_match_reference_and_pack_efficiently(spark, sample_dir):
    docs = collect_sorted(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for doc in docs
        for chunk in split_into_chunks(*doc, 4096)
    ]
    packed_df = queries.packed_pieces(spark, sample_dir)
    assert (
        collect_sorted(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    n_reference_bins = count_best_fit_bins([chunk[3] for chunk in expected], 4096)
    assert count_sequences(packed_df, 4096) <= 1.005 * n_reference_bins


def test_selects_best_fit_bin_and_prefers_longer_chunks(spark):
    packed_df = pack_lengths(spark, [70, 60, 55, 40, 39, 30], 100)
    sequences = (
        packed_df.groupBy("sequence_id").agg({"length": "collect_list"}).collect()
    )
    assert sorted(sorted(row[1]) for row in sequences) == [[30, 70], [39, 55], [40, 60]]


def test_packs_skewed_lengths_across_partitions(shuffling):
    shuffling.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    lengths = [rng.randint(1, 200) for _ in range(2000)] + [37] * 1000
    packed_df = pack_lengths(shuffling, lengths, 200)
    assert to_multiset(packed_df.select("length")) == Counter(
        (length,) for length in lengths
    )
    assert count_sequences(packed_df, 200) <= 1.01 * count_best_fit_bins(lengths, 200)


def test_single_token_chunks_use_minimum_number_of_sequences(spark):
    assert count_sequences(pack_lengths(spark, [1] * 10_000, 4096), 4096) == 3


def test_edge_case_rows_round_trip_through_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_prose(3000, 0),
        "twice",
        "twice",
    ]
    ids = [None, *range(len(texts) - 3), 99, 99]
    docs = with_conflicting_columns(documents(spark, texts, ids), "piece length ids")
    chunks_df = tokenize_and_chunk(docs, Vocabulary.load(WORD_VOCABULARY), 64, end_id=1)
    packed_df = pack_best_fit(
        with_conflicting_columns(chunks_df, "id size row offset sequence_id"), 64
    )
    expected = Counter(
        chunk for doc in zip(ids, texts) for chunk in split_into_chunks(*doc, 64)
    )
    assert to_multiset(packed_df.select(*chunks_df.columns)) == expected

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(packed_df, 64)
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        assert row.id == "extra"


def test_null_and_zero_lengths_are_unassigned_and_oversized_lengths_raise(spark):
    expected = [(None, None, None), (0, None, None), (8, 0, 0)]
    assert collect_sorted(pack_lengths(spark, [None, 0, 8], 8)) == expected
    with pytest.raises(ValueError, match="longer than the capacity"):
        pack_lengths(spark, [9], 8)


def test_empty_input_returns_no_rows(spark):
    assert recipe.build_packing_plan(documents(spark, [])).collect() == []


def test_token_ids_are_shuffled_only_once(shuffling):
    packed_df = recipe.build_packed_tokens(
        documents(shuffling, [generate_prose(50, 0)])
    )
    assert count_shuffles("ids|row", plan_of(packed_df)) == 1


def test_assigns_unique_positions_across_blocks_and_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_ROWS", 4)
    length_expr = "array(5, NULL, 3, 0, 8)[int(id % 5)] AS length"
    chunks_df = spark.range(0, 50, 1, 3).selectExpr("id", length_expr)
    packed_df = pack_best_fit(chunks_df, 8)
    assert to_multiset(packed_df.select(*chunks_df.columns)) == to_multiset(chunks_df)
    assert to_multiset(packed_df.where("sequence_id IS NULL").select("length")) == {
        (None,): 10,
        (0,): 10,
    }
    assert count_sequences(packed_df.where("length > 0"), 8) == 20
