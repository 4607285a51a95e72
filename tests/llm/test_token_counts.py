"""Tests for segmented encoding against full-text tokenization, and histograms against NumPy."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest

from forgeboard.llm import queries, recipe, tokenizing
from forgeboard.llm.corpus import read_table
from forgeboard.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from forgeboard.llm.tokenizing import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    token_ids,
    with_conflicting_columns,
)
from tests.support import collect_sorted

BYTE_VOCABULARY = recipe.STORAGE_VOCABULARY


def encode_texts(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(["skipped", *texts])[1:])
    return [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, recipe.PACKING_VOCABULARY])
def test_segmented_encoding_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PARTS", 3000)
    rng = random.Random(0)
    fragments = [*"   ..,,'\n\t\r1!é́  　\x85\x1c漢İΣ🙂", "a", "The", "'s", "word"]
    fragments.append("<|endoftext|>")
    vocabulary = Vocabulary.load(name)
    for batch in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1000)
        ]
        texts = (
            [generate_prose(500, batch)]
            if batch % 2
            else [*texts, *EDGE_CASE_TEXTS[1:]]
        )
        assert encode_texts(vocabulary, texts) == [
            token_ids(name, text) for text in texts
        ]
    assert encode_texts(vocabulary, ["", ""]) == [[], []]


def test_falls_back_to_full_text_when_splitting_would_change_tokens():
    definition = json.loads(Vocabulary.load(BYTE_VOCABULARY).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    actual = encode_texts(Vocabulary(json.dumps(definition)), ["Stop, go."])
    assert actual == [token_ids(BYTE_VOCABULARY, " Stop, go.")]


def test_special_tokens_can_be_encoded_as_plain_text():
    assert encode_texts(Vocabulary.load(BYTE_VOCABULARY), ["<|endoftext|>"]) == [
        [50256]
    ]
    assert (
        len(
            encode_texts(
                Vocabulary.load(BYTE_VOCABULARY, specials_as_text=True),
                ["<|endoftext|>"],
            )[0]
        )
        > 1
    )


def test_sample_histogram_matches_reference(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    lengths = np.array([len(token_ids(BYTE_VOCABULARY, row.text)) for row in docs])
    columns = (
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "truncated_tokens",
        "total_tokens",
    )
    assert collect_sorted(
        queries.token_length_histogram(spark, sample_dir), *columns
    ) == [
        (
            n,
            (lengths == n).sum(),
            (lengths >= n).sum(),
            np.minimum(lengths, n).sum(),
            lengths.sum(),
        )
        for n in np.unique(lengths)
    ]


def test_truncated_totals_and_quantiles_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "one", generate_prose(8000, 0)]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[None] * len(texts)), "n_tokens n_docs"
    )
    histogram = length_histogram(docs, Vocabulary.load(BYTE_VOCABULARY))
    lengths = np.array([len(token_ids(BYTE_VOCABULARY, text)) for text in texts])

    def compute_totals(limit):
        retained_tokens = np.minimum(lengths, limit).sum()
        return (
            limit,
            retained_tokens,
            lengths.sum() - retained_tokens,
            (lengths > limit).sum(),
        )

    assert collect_sorted(truncated_totals(histogram)) == [
        compute_totals(n) for n in range(lengths.max() + 1)
    ]
    assert collect_sorted(truncated_totals(histogram, [0, 7, 10**9])) == [
        compute_totals(0),
        compute_totals(7),
        compute_totals(10**9),
    ]
    probabilities = [0, 0.25, 0.5, 0.99, 1]
    expected = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert collect_sorted(length_quantiles(histogram, probabilities)) == list(
        zip(probabilities, expected)
    )


def test_empty_input_returns_no_rows(spark):
    histogram = length_histogram(documents(spark, []), Vocabulary.load(BYTE_VOCABULARY))
    assert histogram.collect() == truncated_totals(histogram, [8]).collect() == []
