"""Supervised quality scoring with an additive model over document-level text signals."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from forgeboard.llm.additive_model import AdditiveModel, Boosting, fit_additive_model
from forgeboard.llm.arrays import map_text_column
from forgeboard.llm.text_signals import SIGNALS, measure, text_signals

MAX_TRAINING_ROWS = 30_000
MIN_SCORE = 0.7


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: Boosting = Boosting(),
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` on at most ``max_rows`` labelled documents.

    Sampling is deterministic, by id hash. It bounds both the broadcast and the data collected to
    the driver, and signals are computed only for sampled texts. The features are the ``SIGNALS``
    in order. Labels other than 0 and 1, labels without a document and ids with conflicting labels
    are ignored. Duplicate ids count once. Without any labels, every score is 0.5.
    """
    valid_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .where("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    training_data = (
        docs.select("doc_id", "text")
        .join(broadcast(sample.select("doc_id", "label")), "doc_id")
        .select("doc_id", "label", text_signals().alias("signals"))
        .groupBy("doc_id", "label")
        .agg(F.max("signals").alias("signals"))
        .select("doc_id", "label", "signals.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.column_stack([training_data[name].to_numpy() for name in SIGNALS])
    return fit_additive_model(
        features, training_data["label"].to_numpy().astype(float), boosting
    )


def quality_score(model: AdditiveModel, column: str = "text") -> Column:
    """Return the predicted probability of good quality, based only on the text."""

    def score_batch(texts: pa.Array) -> pa.Array:
        signals = measure(texts)
        return pa.array(
            model.probability(np.column_stack([signals[name] for name in SIGNALS]))
        )

    return map_text_column(score_batch, "double", column)


def classify(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add or replace ``score`` and ``predicted`` (1 if ``score >= min_score``, else 0).

    Requires no shuffle. Identical texts get the same score, null text is treated as empty, and long
    texts are not truncated. Other columns are preserved, including nulls. Empty input produces
    empty output.
    """
    scored = docs.withColumn("score", quality_score(model))
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))
