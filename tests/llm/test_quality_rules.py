"""Tests for text signals against a Python reference, and for the label model's vote weighting."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import struct

from forgeboard.llm import queries
from forgeboard.llm.corpus import read_table
from forgeboard.llm.quality_rules import (
    RULES,
    LabelingRule,
    fit_label_model,
    filter_passing_docs,
    with_rule_predictions,
)
from forgeboard.llm.text_signals import COUNTS, text_signals
from forgeboard.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, collect_sorted, plan_of

# Synthetic, deliberately corrupted texts.
LOW_QUALITY_TEXTS = [
    *(generate_prose(80, seed).replace(" ", "### ") for seed in range(10)),
    *(generate_prose(80, seed).replace(" ", " | ") for seed in range(10)),
    *(generate_prose(80, seed).upper().replace(" ", "!! ") for seed in range(10)),
]
CLEAN_TEXTS = [generate_prose(60 + seed, seed) for seed in range(100)]


def compute_expected_signals(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def apply_quality_rules(docs):
    return with_rule_predictions(docs.withColumn("signals", text_signals()))


def test_sample_signals_match_reference_and_predictions_agree_with_labels(
    spark, sample_dir
):
    predictions_df = queries.rule_verdicts(spark, sample_dir)
    texts = collect_sorted(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [(doc_id, *compute_expected_signals(text)) for doc_id, text in texts]
    assert collect_sorted(predictions_df, "doc_id", *COUNTS, "base_failed") == expected

    labels = read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    labeled_df = predictions_df.join(labels, "doc_id")
    assert (
        labeled_df.where("kept <> (good AND NOT base_failed)").count()
        <= 0.01 * labeled_df.count()
    )


def test_signals_match_reference_for_edge_case_and_long_texts(spark):
    at_threshold = "a b c d e " * 5 + " ".join(f"w{n}" for n in range(25))
    high_cardinality_text = " ".join(f"w{n % 400_000}" for n in range(450_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "x y",
        "z x y",
        "z",
        at_threshold,
        high_cardinality_text,
        generate_prose(49, 0),
    ]
    actual = collect_sorted(
        apply_quality_rules(documents(spark, texts).coalesce(1)),
        "doc_id",
        *COUNTS,
        "base_failed",
    )
    assert actual == [
        (doc_id, *compute_expected_signals(text)) for doc_id, text in enumerate(texts)
    ]


def test_drops_low_quality_docs_but_tolerates_one_negative_vote(spark):
    with_repeated_lines = generate_prose(300, "long") + "\nsee above\nnote" * 4
    docs = documents(spark, [*CLEAN_TEXTS, with_repeated_lines, *LOW_QUALITY_TEXTS])
    assert {row.text for row in filter_passing_docs(docs).collect()} == {
        *CLEAN_TEXTS,
        with_repeated_lines,
    }
    negative_votes = sum(
        (rule.vote(text_signals()) == -1).cast("int") for rule in RULES
    )
    assert (
        documents(spark, [with_repeated_lines]).select(negative_votes).first()[0] == 1
    )


@pytest.mark.parametrize(
    ("texts", "n_kept"),
    [(CLEAN_TEXTS, 100), (LOW_QUALITY_TEXTS, 0), ([], 0), (CLEAN_TEXTS[:1], 1)],
)
def test_single_class_corpus_gets_uniform_predictions(spark, texts, n_kept):
    assert apply_quality_rules(documents(spark, texts)).where("kept").count() == n_kept


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    is_bad = rng.random((20_000, 1)) < 0.3
    predicted_bad = is_bad == (rng.random((20_000, 5)) < accuracies)
    schema = "n_words double, a double, b double, c double, d double, e double"
    signals_df = create_local_df(
        spark, schema, [(1.0, *row) for row in predicted_bad.astype(float).tolist()]
    )
    model = fit_label_model(
        signals_df, struct("*"), [LabelingRule(name, good=0, bad=1) for name in "abcde"]
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)


def test_filter_preserves_duplicates_null_ids_and_extra_columns(spark):
    docs = documents(
        spark,
        [CLEAN_TEXTS[0], CLEAN_TEXTS[0], CLEAN_TEXTS[1], None],
        ids=[1, 1, None, 2],
    )
    docs = with_conflicting_columns(docs, "row signals kept n_words vote_0 count")
    filtered_df = filter_passing_docs(docs)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df) == to_multiset(docs.where("text IS NOT NULL"))
    assert "Exchange" not in plan_of(filtered_df)
    expected = [(None, True), (1, True), (1, True), (2, False)]
    assert collect_sorted(apply_quality_rules(docs), "doc_id", "kept") == expected
