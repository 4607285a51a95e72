"""Tests for token file round trips, random access by document, and corruption detection."""

import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PySparkException

from forgeboard.llm import queries, recipe
from forgeboard.llm.corpus import read_table
from forgeboard.llm.seekable import DamagedFile, read_index
from forgeboard.llm.token_files import (
    read_token_files,
    read_token_index,
    write_token_files,
)
from forgeboard.llm.tokenizing import Vocabulary
from forgeboard.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    pack_token_ids,
    documents,
    generate_prose,
    token_ids,
    with_conflicting_columns,
)
from tests.support import collect_sorted

BYTE_VOCABULARY = recipe.STORAGE_VOCABULARY


def build_expected_rows(docs, end_id=0):
    encoded = [[*token_ids(BYTE_VOCABULARY, text), end_id] for _, text in docs]
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (doc[0], offset, len(ids), pack_token_ids(ids))
        for doc, offset, ids in zip(docs, offsets, encoded)
    ]


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "token [files]"


@pytest.fixture
def write(folder):
    def write_docs(docs, end_id=0, **options):
        write_token_files(
            docs, str(folder), Vocabulary.load(BYTE_VOCABULARY), end_id, **options
        )
        return sorted(folder.glob("*.zst"))

    return write_docs


def test_sample_round_trips_through_token_files(spark, sample_dir):
    docs = collect_sorted(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [(*row[:3], zlib.crc32(row[3])) for row in build_expected_rows(docs)]
    assert collect_sorted(queries.stored_tokens(spark, sample_dir)) == expected


@pytest.mark.parametrize("end_id", [0, 70_000], ids=["two bytes", "four bytes"])
def test_edge_case_rows_are_sorted_across_files(shuffling, folder, write, end_id):
    shuffling.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(100_000, 0),
        *(generate_prose(9, n) for n in range(30)),
        "twice",
        "twice",
    ]
    ids = [None, -(2**63), *range(len(texts) - 4), 2**62, 2**62]
    docs = with_conflicting_columns(
        documents(shuffling, texts[::-1], ids[::-1]), "origin file start"
    )
    assert len(write(docs, end_id, docs_per_file=3)) >= len(texts) / 3
    actual = collect_sorted(read_token_files(shuffling, str(folder)))
    assert actual == build_expected_rows(list(zip(ids, texts)), end_id)


def test_standard_zstd_reader_returns_raw_token_ids(spark, write):
    (file,) = write(documents(spark, ["one two", "three"]))
    with file.open("rb") as stream:
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(stream, read_across_frames=True)
            .read()
        )
    ids = [
        *token_ids(BYTE_VOCABULARY, "one two"),
        0,
        *token_ids(BYTE_VOCABULARY, "three"),
        0,
    ]
    assert decompressed == b"".join(token.to_bytes(2, "little") for token in ids)


def test_reads_and_verifies_only_requested_frames(spark, folder, write):
    texts = [generate_prose(50, n) for n in range(5)]
    (file,) = write(documents(spark, texts))
    frame = read_token_index(spark, str(folder)).where("doc_id = 2").first()
    corrupted = bytearray(file.read_bytes())
    corrupted[frame.position + frame.stored_bytes - 3] ^= 1
    file.write_bytes(corrupted)

    requested_ids_df = create_local_df(spark, "doc_id long", [(3,), (1,), (3,), (42,)])
    expected = build_expected_rows(list(enumerate(texts)))
    assert collect_sorted(read_token_files(spark, str(folder), requested_ids_df)) == [
        expected[1],
        expected[3],
    ]
    with pytest.raises(PySparkException, match="DamagedFile"):
        read_token_files(spark, str(folder)).collect()


def test_rejects_truncated_file(spark, write):
    file_bytes = write(documents(spark, ["one"]))[0].read_bytes()
    for truncated in (file_bytes[:-1], file_bytes[:4], file_bytes[1:]):
        with pytest.raises(DamagedFile):
            read_index(pa.BufferReader(truncated))


def test_reads_only_files_listed_in_manifest(spark, folder, write):
    (file,) = write(documents(spark, ["one"]))
    (folder / "tokens-00000000-00000-lostattempt.zst").write_bytes(file.read_bytes())
    with pytest.raises(PySparkException, match="already exists"):
        write(documents(spark, ["two"]))
    assert collect_sorted(read_token_files(spark, str(folder))) == build_expected_rows(
        [(0, "one")]
    )


def test_empty_input_writes_no_token_files(spark, folder, write):
    assert write(documents(spark, [])) == []
    assert read_token_files(spark, str(folder)).collect() == []
