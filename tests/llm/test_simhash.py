"""Tests for SimHash against a Python reference, and block-table search against brute force."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from forgeboard.llm.simhash import (
    as_hex,
    compute_fingerprints,
    find_near_pairs,
    with_near_counts,
)
from forgeboard.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted, plan_of

FINGERPRINT_SCHEMA = "doc_id long, fingerprint long"
SPARK_HASH_SEED = 42


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def by_voting(text):
    bit_weights = [0] * 64
    for term in set(words((text or "").lower())):
        term_hash = xxhash.xxh64_intdigest(term.encode(), SPARK_HASH_SEED)
        for bit in range(64):
            bit_weights[bit] += min(len(term), 16) * (1 if term_hash >> bit & 1 else -1)
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_weights[bit] > 0))


def make_clustered_fingerprints():
    rng = random.Random(0)
    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 5)) for n in range(400)
    )
    return [to_signed_int64(rng.choice(centers) ^ mask) for mask in flip_masks]


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "tie one",
        "x" * 5000 + " short",
        generate_prose(150_000, 0),
    ]
    fingerprints_df = compute_fingerprints(
        with_conflicting_columns(documents(spark, texts), "term hash weight key_0")
    )
    assert collect_sorted(fingerprints_df) == list(enumerate(map(by_voting, texts)))
    assert "Python" not in plan_of(fingerprints_df)


def test_small_edits_produce_small_hamming_distance(spark):
    texts = [
        generate_prose(400, 1),
        apply_random_edits(generate_prose(400, 1), 2, 0),
        generate_prose(400, 2),
    ]
    original, edited, unrelated = (
        row[1] for row in collect_sorted(compute_fingerprints(documents(spark, texts)))
    )
    assert (
        hamming_distance(original, edited)
        <= 6
        < 16
        <= hamming_distance(original, unrelated)
    )


def test_duplicate_and_null_ids_aggregate_to_one_fingerprint_per_id(spark):
    docs = documents(spark, ["a bc", "a bc", "def", "ghij"], ids=[1, 1, None, None])
    assert collect_sorted(compute_fingerprints(docs)) == [
        (None, by_voting("def ghij")),
        (1, by_voting("a bc")),
    ]


@pytest.mark.parametrize(
    ("radius", "blocks", "bucket_size"), [(3, 6, 256), (3, 4, 20), (1, 2, 2)]
)
def test_finds_each_pair_within_radius_exactly_once(
    shuffling, radius, blocks, bucket_size
):
    fingerprints = make_clustered_fingerprints()
    counts = Counter(fingerprints)
    fingerprints_df = create_local_df(
        shuffling, FINGERPRINT_SCHEMA, list(enumerate(fingerprints))
    )
    assert collect_sorted(
        find_near_pairs(fingerprints_df, radius, blocks, bucket_size)
    ) == [
        (left, counts[left], right, counts[right], hamming_distance(left, right))
        for left, right in combinations(sorted(counts), 2)
        if hamming_distance(left, right) <= radius
    ]


def test_neighbor_counts_match_brute_force(spark):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = create_local_df(
        spark, FINGERPRINT_SCHEMA, [(None, None), *enumerate(fingerprints)]
    )
    result_df = with_near_counts(
        with_conflicting_columns(fingerprints_df, "n_near row count _salt")
    )
    counts = [
        sum(hamming_distance(left, right) <= 3 for right in fingerprints) - 1
        for left in fingerprints
    ]
    assert collect_sorted(result_df, "doc_id", "n_near") == [
        (None, None),
        *enumerate(counts),
    ]


def test_hex_has_sixteen_digits(spark):
    fingerprints_df = create_local_df(spark, FINGERPRINT_SCHEMA, [(0, 10), (1, -1)])
    assert collect_sorted(fingerprints_df.select(as_hex("fingerprint"))) == [
        ("0" * 15 + "a",),
        ("f" * 16,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert with_near_counts(compute_fingerprints(documents(spark, []))).collect() == []
