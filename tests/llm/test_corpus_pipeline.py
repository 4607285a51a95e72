"""Test each pipeline stage on the output of the previous stage. All documents are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from forgeboard.llm import recipe
from forgeboard.llm.packing import assemble_sequences
from forgeboard.operators.frames import create_local_df
from forgeboard.runtime.scratch import stash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    pack_token_ids,
    documents,
    apply_random_edits,
    generate_prose,
    token_ids,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_sorted

CLEAN_DOCUMENTS = {n: generate_prose(80 + 7 * n, n) for n in range(40)} | {
    40: generate_prose(20_000, "long")
}
DUPLICATE_DOCUMENTS = {
    100: CLEAN_DOCUMENTS[0],
    101: CLEAN_DOCUMENTS[1].title(),
    102: apply_random_edits(CLEAN_DOCUMENTS[30], 2, 0),
}
# Deliberately corrupted: noisy documents fail the quality rules, while fragmented ones are
# rejected only by the classifier trained on the labels.
NOISY_DOCS = {
    200 + n: generate_prose(90, f"noisy {n}").replace(" ", "%%% ") for n in range(10)
}
FRAGMENTED_DOCS = {
    300 + n: generate_prose(90, f"choppy {n}").replace(".", "").replace(" ", ". ")
    for n in range(20)
}


def write_corpus(spark, data_dir, rows, labels):
    texts = [text for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]
    sources = [("books", "web", None)[(doc_id or 0) % 3] for doc_id in ids]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids, sources), "row score kept size node length"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        *(CLEAN_DOCUMENTS | DUPLICATE_DOCUMENTS | NOISY_DOCS | FRAGMENTED_DOCS).items(),
        *enumerate(EDGE_CASE_TEXTS, 400),
    ]
    rows += [(2, CLEAN_DOCUMENTS[2]), (None, generate_prose(99, "no id"))]
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCUMENTS))
        for doc_id in CLEAN_DOCUMENTS | NOISY_DOCS | FRAGMENTED_DOCS
    ]
    stage_outputs = {"input": write_corpus(spark, data_dir, rows, labels)}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = stash(
            stage(spark, list(stage_outputs.values())[-1], data_dir)
        )
    return stage_outputs


def count_doc_ids(df):
    return Counter(row.doc_id for row in df.collect())


def test_each_filter_removes_expected_documents(results):
    assert count_doc_ids(results["quality_rules"]) == Counter(
        [*CLEAN_DOCUMENTS, *DUPLICATE_DOCUMENTS, *FRAGMENTED_DOCS, 2, None]
    )
    assert count_doc_ids(results["quality_classifier"]) == Counter(
        [*CLEAN_DOCUMENTS, *DUPLICATE_DOCUMENTS, 2, None]
    )
    assert count_doc_ids(results["near_duplicates"]) == Counter([*CLEAN_DOCUMENTS])
    assert to_multiset(results["near_duplicates"]) <= to_multiset(results["input"])


def test_all_stages_except_last_preserve_schema(results):
    assert all(
        df.dtypes == results["input"].dtypes for df in list(results.values())[:-1]
    )


def test_source_mix_upsamples_whole_documents_to_match_report(results):
    copy_counts = count_doc_ids(results["source_mix"])
    assert set(to_multiset(results["source_mix"])) <= set(
        to_multiset(results["near_duplicates"])
    )
    assert max(copy_counts.values()) == 2
    for row in recipe.build_training_mix(results["near_duplicates"]).report().collect():
        assert abs(copy_counts[row.doc_id] - row.taken / row["size"]) < 1


def test_packing_preserves_token_counts(results):
    expected = Counter()
    for row in results["source_mix"].collect():
        expected[row.doc_id] += len(token_ids(recipe.PACKING_VOCABULARY, row.text)) + 1
    assert collect_sorted(results["packing"].groupBy("doc_id").sum("length")) == sorted(
        expected.items()
    )


def test_packed_sequences_contain_expected_token_ids(results):
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(results["packing"]).collect()
    }
    for row in results["packing"].collect():
        expected_ids = [
            *token_ids(recipe.PACKING_VOCABULARY, CLEAN_DOCUMENTS[row.doc_id]),
            recipe.PACKING_END_ID,
        ]
        packed_bytes = sequences[row.sequence_id][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
        assert (
            packed_bytes
            == row.ids
            == pack_token_ids(expected_ids[row.start : row.start + row.length])
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
