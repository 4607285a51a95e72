"""Tests for near-duplicate grouping against brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from forgeboard.llm import near_duplicates, queries, sql
from forgeboard.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from forgeboard.llm.shingles import sketch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    brute_force_duplicate_groups,
    generate_prose,
    shingle_set,
    query_documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def make_numbered_text(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def assert_matches_brute_force(spark, texts, config=SimilarityConfig()):
    ids = random.Random(0).sample(range(-5000, 5000), len(texts))
    groups_df = near_duplicate_groups(documents(spark, texts, ids), config)
    assert collect_sorted(groups_df) == brute_force_duplicate_groups(
        dict(zip(ids, texts)), config.percent
    )


def test_sample_groups_match_reference_sql(spark, sample_dir):
    expected = query_documents(sql.NEAR_DUPLICATES, sample_dir)
    assert collect_sorted(queries.near_duplicates(spark, sample_dir)) == sorted(
        expected
    )


def test_edge_cases_thresholds_and_transitive_chains_match_brute_force(spark):
    at_threshold = [make_numbered_text(0, 34), make_numbered_text(0, 44)]
    below_threshold = [make_numbered_text(100, 178), make_numbered_text(100, 204)]
    chain = [make_numbered_text(1000 + 8 * step, 1100 + 8 * step) for step in range(40)]
    short_texts = ["A b", "a  B", "a b c", "Ä b", "ä b", "a b c d e", "a b c d"]
    long_texts = [
        generate_prose(60_000, 0),
        apply_random_edits(generate_prose(60_000, 0), 500, 1),
        generate_prose(30_000, 0),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *at_threshold,
        *below_threshold,
        *chain,
        *short_texts,
        *long_texts,
    ]
    assert_matches_brute_force(spark, texts)


@pytest.mark.parametrize(
    "rule", [SimilarityConfig(), SimilarityConfig(percent=85, leaf_size=2)]
)
def test_dense_clusters_match_brute_force(shuffling, rule):
    passage = generate_prose(120, "passage")
    original = generate_prose(150, "original")
    templated = [f"{generate_prose(20 + n % 30, n)} {passage}" for n in range(250)] + [
        f"a b c {passage}"
    ]
    variants = [apply_random_edits(original, 1 + n % 9, n) for n in range(250)]
    assert_matches_brute_force(
        shuffling, [*templated, *variants, *[generate_prose(50, "copy")] * 200], rule
    )


def test_comparison_count_is_linear_in_group_size(spark, monkeypatch):
    pair_counts = []
    verify_pairs = near_duplicates._confirmed

    def count_and_verify_pairs(pairs, *args):
        pair_counts.append(pairs.count())
        return verify_pairs(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_verify_pairs)
    original = generate_prose(200, 0)
    passage = generate_prose(100, 1)
    texts = [apply_random_edits(original, 1 + n % 3, n) for n in range(1500)]
    texts += [f"{generate_prose(40, f'own {n}')} {passage}" for n in range(1500)]
    assert near_duplicate_groups(documents(spark, texts)).where("kept").count() == 1501
    assert sum(pair_counts) < 3 * len(texts)


def test_band_collision_rate_tracks_jaccard_similarity(spark):
    texts = [
        text
        for n in range(150)
        for text in (
            generate_prose(200, n),
            apply_random_edits(generate_prose(200, n), 6, n),
        )
    ]
    signatures_df = documents(spark, texts).select(
        "doc_id", sketch(5, 32)["signature"].alias("signature")
    )
    bands = np.array([signature for _, signature in collect_sorted(signatures_df)])
    shingles = list(map(shingle_set, texts))
    jaccard = np.array(
        [len(a & b) / len(a | b) for a, b in zip(shingles[::2], shingles[1::2])]
    )
    assert (bands[::2] == bands[1::2]).mean() == pytest.approx(
        (jaccard**4).mean(), abs=0.025
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = [
        generate_prose(60, 0),
        generate_prose(60, 0),
        generate_prose(60, 0),
        "a lesser text",
        "greater",
        "no id",
        None,
    ]
    docs = documents(spark, texts, ids=[4, 4, 9, 5, 5, None, 6])
    docs = with_conflicting_columns(
        docs, "node kept row chosen component_id count size"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(4, texts[0], "extra"), (5, "greater", "extra"), (6, None, "extra")]
    assert collect_sorted(deduplicated_df, "doc_id", "text", "kept") == expected


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
