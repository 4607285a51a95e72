"""Tests for source mixing against a reference allocation, and for shard and block layout."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_count

from forgeboard.llm import queries, recipe
from forgeboard.llm.corpus import WORD_PATTERN, read_table
from forgeboard.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_sources,
    named_weights,
    permute_index,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, collect_sorted, plan_of

MIX_RULE = MixConfig(volume=1.5, max_epochs=2, block_words=16, shard_blocks=50)
WEIGHTS = (3, 1, 2)


def compute_expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: WEIGHTS[rank % 3] for rank, name in enumerate(names)}
    targets = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(targets.values())
        quotas = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name, quota in quotas.items() if quota > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | quotas
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del weights[name]


def assert_meets_targets(report_df, docs):
    doc_stats = {
        row.doc_id: (row.source, len(words(row.text))) for row in docs.collect()
    }
    sizes, sampled_words = Counter(), Counter()
    for source, size in doc_stats.values():
        sizes[source] += size
    targets = compute_expected_targets(sizes)
    rows = report_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(doc_stats)
    for row in rows:
        source, size = doc_stats[row.doc_id]
        assert (row["size"], row.source_size) == (size, sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert 0 <= row.taken <= 2 * size
        sampled_words[source] += row.taken
    assert all(abs(sampled_words[source] - targets[source]) <= 0.5 for source in sizes)


@pytest.fixture(scope="module")
def docs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(5 + n % 90, n) for n in range(200)),
        generate_prose(30_000, "long"),
        "",
    ]
    sources = [
        ("a", "B", "é", None, "hot", "hot")[n % 6] for n in range(len(texts) - 1)
    ]
    df = documents(spark, texts, sources=[*sources, "wordless"])
    return with_conflicting_columns(df, "size row epoch spans whole weight")


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, cyclic_weights(*WEIGHTS), MIX_RULE)


def test_sample_mix_meets_targets(spark, sample_dir):
    report_df = queries.source_mix(spark, sample_dir)
    assert_meets_targets(report_df, read_table(spark, sample_dir, "documents"))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan_of(report_df))


def test_edge_case_texts_and_sources_meet_targets(mix, docs):
    assert_meets_targets(mix.report(), docs)


def test_mix_is_deterministic_across_partitionings(shuffling, mix, docs):
    shuffling.conf.set("spark.sql.shuffle.partitions", "3")
    repartitioned_df = shuffling.createDataFrame(docs.toArrow()).repartition(5)
    assert collect_sorted(
        mix_sources(repartitioned_df, cyclic_weights(*WEIGHTS), MIX_RULE).spans
    ) == collect_sorted(mix.spans)


def test_shards_are_full_and_source_counts_have_multinomial_variance(mix):
    slots = defaultdict(list)
    for span in (
        mix.spans.join(mix.sizes.drop("size"), "doc_id").orderBy("offset").collect()
    ):
        assert span.offset == sum(
            previous.n_words for previous in slots[span.shard, span.slot]
        )
        slots[span.shard, span.slot].append(span)
    assert sorted(slots) == [
        divmod(n, MIX_RULE.shard_blocks) for n in range(len(slots))
    ]
    block_size_counts = Counter(
        sum(span.n_words for span in spans) for spans in slots.values()
    )
    assert max(block_size_counts) == MIX_RULE.block_words
    assert (
        len(slots) - block_size_counts[MIX_RULE.block_words]
        <= MIX_RULE.max_epochs * mix.sources.count()
    )

    hot_counts = np.bincount(
        [shard for (shard, _), spans in slots.items() if spans[0].source == "hot"]
    )[:-1]
    hot_fraction = hot_counts.mean() / MIX_RULE.shard_blocks
    assert hot_counts.var() == pytest.approx(
        MIX_RULE.shard_blocks * hot_fraction * (1 - hot_fraction), rel=0.5
    )


def test_passages_match_sampled_word_spans(mix, docs):
    texts = {row.doc_id: row.text for row in docs.collect()}
    words_by_id = {doc_id: words(text) for doc_id, text in texts.items()}
    passages = mix.passages()
    assert collect_sorted(passages.drop("text")) == collect_sorted(mix.spans)
    for row in passages.collect():
        assert (
            words(row.text)
            == words_by_id[row.doc_id][row.first_word : row.first_word + row.n_words]
        )
        assert row.text in texts[row.doc_id]


def test_whole_document_rounding_error_is_at_most_half_a_document(mix, docs):
    rows_by_id = {row.doc_id: tuple(row) for row in docs.collect()}
    row_counts = to_multiset(mix.documents())
    assert set(row_counts) <= set(rows_by_id.values())
    assert set(row_counts.values()) == {1, 2}
    total_error = Counter()
    max_rounded_size = Counter()
    for row in mix.report().where("size > 0").collect():
        rounding_error = row_counts[rows_by_id[row.doc_id]] * row["size"] - row.taken
        assert abs(rounding_error) < row["size"]
        total_error[row.source] += rounding_error
        max_rounded_size[row.source] = max(
            max_rounded_size[row.source], row["size"] * bool(rounding_error)
        )
    assert all(
        2 * abs(total_error[source]) <= max_rounded_size[source]
        for source in total_error
    )


def test_whole_document_mix_meets_targets_within_tolerance(spark, large_sample_dir):
    mix = recipe.build_training_mix(read_table(spark, large_sample_dir, "documents"))
    word_counts_df = (
        mix.documents()
        .groupBy("source")
        .agg(F.sum(regexp_count("text", lit(WORD_PATTERN))))
    )
    targets = dict(collect_sorted(mix.sources, "source", "target"))
    assert dict(word_counts_df.collect()) == pytest.approx(targets, rel=0.01)


def test_sources_without_weights_are_not_sampled(spark):
    docs = documents(
        spark, ["a b c d"] * 5, [1, 1, None, 2, 3], ["x", "x", "x", "y", None]
    )
    report_df = mix_sources(
        docs, named_weights({"x": 1}), MixConfig(volume=5, max_epochs=3)
    ).report()
    assert collect_sorted(report_df, "doc_id", "target", "taken") == [
        (1, 12, 12),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_permute_index_is_bijective(spark):
    indices_df = spark.range(1, 70).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS place"
    )
    permuted_df = indices_df.withColumn(
        "new", permute_index(col("place"), col("size"), lit(1))
    )
    assert collect_sorted(permuted_df, "size", "new") == collect_sorted(indices_df)
    assert permuted_df.where("new = place").count() < 0.05 * indices_df.count()


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_returns_empty_mix(spark, texts):
    mix = mix_sources(documents(spark, texts), cyclic_weights(*WEIGHTS), MIX_RULE)
    assert collect_sorted(mix.report(), "target", "taken") == [(0, 0)] * len(texts)
    assert mix.documents().collect() == []
