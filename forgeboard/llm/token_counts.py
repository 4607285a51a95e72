"""Exact token statistics from a histogram of encoded lengths.

Texts are encoded once, and only counts per length are shuffled. A corpus of T tokens has at most
sqrt(2T) + 1 distinct lengths, so all downstream queries run against a small table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lead, lit, sequence

from forgeboard.llm.arrays import map_text_column
from forgeboard.llm.tokenizing import ENCODING_SLICE_BYTES, Vocabulary


def token_count(vocabulary: Vocabulary, column: str = "text") -> Column:
    """Count the tokens in each full text, without adding special tokens. Null texts count as 0."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(vocabulary.encode(texts)[1]))

    return map_text_column(count_tokens, "long", column, ENCODING_SLICE_BYTES)


def length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per encoded length ``n_tokens``, with ``n_docs`` and cumulative totals.

    - ``docs_at_least``, ``tokens_at_least``: document and token counts at or above this length.
    - ``total_docs``, ``total_tokens``: document and token counts for the whole corpus.
    - ``quantile``: the fraction of documents at or below this length.
    - ``truncated_tokens``: the tokens remaining if every document is truncated to this length.
    - ``min_limit``: the row covers context limits from this value up to ``n_tokens``.

    Only ``text`` is read, and duplicate rows are counted. Null and empty texts have length 0, and
    long texts are encoded without truncation. Empty input produces an empty result.
    """
    by_length = docs.select(token_count(vocabulary).alias("n_tokens")).groupBy(
        "n_tokens"
    )
    longest_first = Window.orderBy(desc("n_tokens"))
    corpus_window = Window.partitionBy()
    tokens = col("n_tokens") * col("n_docs")
    return (
        by_length.agg(count("*").alias("n_docs"))
        .withColumns(
            {
                "docs_at_least": F.sum("n_docs").over(longest_first),
                "tokens_at_least": F.sum(tokens).over(longest_first),
                "total_docs": F.sum("n_docs").over(corpus_window),
                "total_tokens": F.sum(tokens).over(corpus_window),
                "min_limit": lead("n_tokens", 1, -1).over(longest_first) + 1,
            }
        )
        .withColumn(
            "quantile", expr("(total_docs - docs_at_least + n_docs) / total_docs")
        )
        .withColumn("truncated_tokens", _tokens_after_truncation("n_tokens"))
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest length whose cumulative fraction reaches each probability (0 to 1)."""
    share_col = explode(lit([float(p) for p in probabilities])).alias("share")
    candidates = histogram.select(share_col, "quantile", "n_tokens").where(
        "quantile >= share"
    )
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def truncated_totals(
    histogram: DataFrame, limits: Sequence[int] | None = None
) -> DataFrame:
    """Compute ``truncated_tokens``, ``lost_tokens`` and ``cut_docs`` per ``context_limit``.

    ``truncated_tokens`` counts the tokens remaining after truncation. ``limits`` defaults to every
    limit up to the length of the longest document.
    """
    is_longest = col("docs_at_least") == col("n_docs")

    def covers_limit(limit: Column) -> Column:
        return (limit >= col("min_limit")) & ((limit <= col("n_tokens")) | is_longest)

    if limits is None:
        row_limits = sequence("min_limit", "n_tokens")
    else:
        row_limits = F.filter(
            lit(sorted(set(limits))).cast("array<long>"), covers_limit
        )
    remaining_tokens = _tokens_after_truncation("least(context_limit, n_tokens)")
    return histogram.withColumn("context_limit", explode(row_limits)).select(
        "context_limit",
        remaining_tokens.alias("truncated_tokens"),
        (col("total_tokens") - remaining_tokens).alias("lost_tokens"),
        expr("docs_at_least - if(context_limit < n_tokens, 0, n_docs) AS cut_docs"),
    )


def _tokens_after_truncation(limit: str) -> Column:
    return expr(f"total_tokens - tokens_at_least + {limit} * docs_at_least")
