"""Tests for the additive model on known functions and for quality scores on held-out labels."""

import zlib

import numpy as np
import pytest

from forgeboard.llm import queries, recipe
from forgeboard.llm.additive_model import Boosting, fit_additive_model
from forgeboard.llm.corpus import read_table
from forgeboard.llm.quality_classifier import classify, fit_classifier
from forgeboard.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted, plan_of

LABEL_SCHEMA = "doc_id long, quality int"

# Synthetic texts; those at even indices are deliberately corrupted.
TEXTS = [
    generate_prose(40, n).replace(" ", " " if n % 2 else "$$$ ") for n in range(40)
]
LABEL_ROWS = [(n, n % 2) for n in range(40)]


def predict_scores(docs, model):
    return [
        score for _, score in collect_sorted(classify(docs, model), "doc_id", "score")
    ]


def test_per_class_recall_is_high_on_held_out_documents(spark, sample_dir):
    labels = dict(
        collect_sorted(read_table(spark, sample_dir, "labels"), "doc_id", "quality")
    )
    predictions = queries.quality_scores(spark, sample_dir).collect()
    assert len(predictions) == read_table(spark, sample_dir, "documents").count()
    for row in predictions:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert row.predicted == (row.score >= 0.7)
    for label in (0, 1):
        held_out_rows = [
            row
            for row in predictions
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark):
    docs = documents(spark, TEXTS)
    flipped_rows = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 4 == 2))
        for doc_id, label in LABEL_ROWS
    ]
    models = [
        recipe.train_quality_model(docs, create_local_df(spark, LABEL_SCHEMA, rows))
        for rows in (LABEL_ROWS, flipped_rows)
    ]
    assert predict_scores(docs, models[0]) == predict_scores(docs, models[1])


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def fit_and_evaluate(n_pairs):
        model = fit_additive_model(
            features[:4000], labels[:4000], Boosting(n_pairs=n_pairs)
        )
        return model, np.mean(
            (model.probability(features[4000:]) > 0.5) == labels[4000:]
        )

    model, accuracy = fit_and_evaluate(1)
    assert (1, 3) in model.tables
    assert accuracy > 0.93
    assert fit_and_evaluate(0)[1] < 0.6


def test_additive_model_learns_nonlinear_effect():
    rng = np.random.default_rng(1)
    features = rng.uniform(-2, 2, (20_000, 1))
    true_probability = 1 / (1 + np.exp(features[:, 0] ** 2 - 1))
    model = fit_additive_model(
        features, (rng.random(20_000) < true_probability).astype(float)
    )
    assert np.abs(model.probability(features) - true_probability).mean() < 0.025


def test_edge_case_scores_depend_only_on_text(spark):
    dirty_label_rows = [(None, 1), (3, None), (5, 7), (999, 0), (1, 1), (2, 1)]
    labels = with_conflicting_columns(
        create_local_df(spark, LABEL_SCHEMA, LABEL_ROWS + dirty_label_rows),
        "label text",
    )
    model = fit_classifier(
        with_conflicting_columns(documents(spark, TEXTS), "label quality"), labels
    )

    texts = [*EDGE_CASE_TEXTS, generate_prose(100_000, 0), TEXTS[1], TEXTS[1]]
    docs = documents(spark, texts, ids=[None, *range(len(texts) - 3), 77, 77])
    scored_df = classify(
        with_conflicting_columns(docs, "score predicted signals"), model
    )
    scores_by_text = {row.text: row.score for row in scored_df.collect()}
    assert scored_df.count() == len(texts)
    assert all(0 <= score <= 1 for score in scores_by_text.values())
    assert scores_by_text[None] == scores_by_text[""]
    assert min(scores_by_text[texts[-3]], scores_by_text[TEXTS[1]]) > 0.7
    assert "Exchange" not in plan_of(scored_df)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, TEXTS)
    labels = create_local_df(spark, LABEL_SCHEMA, LABEL_ROWS)
    model_a, model_b = (
        fit_classifier(docs.repartition(n), labels, max_rows=6) for n in (1, 5)
    )
    assert max(len(edges) for edges in model_a.edges) == 5
    assert predict_scores(docs, model_a) == predict_scores(docs, model_b)


@pytest.mark.parametrize("texts", [[], TEXTS[:2]])
def test_scores_default_to_one_half_without_labels(spark, texts):
    docs = documents(spark, texts)
    assert predict_scores(
        docs, fit_classifier(docs, create_local_df(spark, LABEL_SCHEMA, []))
    ) == [0.5] * len(texts)
