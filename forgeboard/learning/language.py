"""Infer a repository's language from its description and owner.

The model is naive Bayes over word tokens, with the owner as an extra token. It is stored as a
DataFrame of counts, so the vocabulary can grow with the data without having to fit on one node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, expr, size

from forgeboard.operators.joins import join_spread
from forgeboard.runtime.scratch import materialize_with_metric

# Mixture weight of the per-language word distribution; the rest goes to the corpus-wide background.
_TYPICAL = 0.7


def infer_language(train_df: DataFrame, predict_df: DataFrame) -> DataFrame:
    """Add ``predicted_language`` to ``predict_df``.

    Falls back to the most common language when all of a row's tokens are out of vocabulary.
    Both inputs need ``repo_id``, ``owner_login`` and ``description``; ``train_df`` also needs
    ``language``.
    """
    counts, total_words = materialize_with_metric(
        _explode_words(train_df, "language").groupBy("language", "word").count(),
        "sum(count)",
    )
    languages = train_df.groupBy("language").agg(
        expr("count(*) AS repos"), F.sum(size(_tokenize())).alias("language_words")
    )
    word_totals = counts.groupBy("word").agg(expr("sum(count) AS word_uses"))
    # Jelinek-Mercer smoothing: relative to the corpus-wide background, a word unseen in a language
    # has the same penalty for every language, so only matching words need to be summed.
    scale = _TYPICAL / (1 - _TYPICAL) * total_words
    weight = f"log1p({scale}D * count / language_words / word_uses) AS weight"
    word_weights = join_spread(
        counts.join(word_totals, "word"), languages, ["language"]
    ).selectExpr("word", "language", "repos", weight)
    predictions = (
        join_spread(_explode_words(predict_df, "repo_id"), word_weights, ["word"])
        .groupBy("repo_id", "language")
        .agg(expr("ln(max(repos)) + sum(weight) AS score"))
        .groupBy("repo_id")
        .agg(expr("max(struct(round(score, 9), language)).language AS guess"))
    )
    most_common_language = languages.selectExpr(
        "max(struct(repos, language)).language"
    ).scalar()
    return predict_df.join(predictions, "repo_id", "left").select(
        *predict_df.columns,
        coalesce("guess", most_common_language).alias("predicted_language"),
    )


def _tokenize() -> Column:
    words = r"regexp_extract_all(lower(coalesce(description, '')), r'[\p{L}\p{N}]+', 0)"
    return expr(f"array_union({words}, array_compact(array('@' || owner_login)))")


def _explode_words(repositories: DataFrame, keep: str) -> DataFrame:
    return repositories.select(keep, explode(_tokenize()).alias("word"))
