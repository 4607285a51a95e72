"""Store token ids in seekable Zstandard files that support random access by document.

Tasks write directly to the shared file system, using file names unique to each attempt. Spark
commits the ``manifest`` table last, in the same folder, to list the valid files. A lost executor
or a speculative task can therefore leave an orphan file, but never an incorrect result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from tokenizers import Tokenizer

from forgeboard.llm.arrays import lengths_to_offsets, slice_by_bytes
from forgeboard.llm.corpus import text_or_empty
from forgeboard.llm.seekable import FrameWriter, decode_frame, read_index
from forgeboard.llm.tokenizing import ENCODING_SLICE_BYTES, Vocabulary
from forgeboard.runtime.files import FileSystemClient, escape_glob
from forgeboard.runtime.session import distribute_package, shuffle_partitions

_INDEX_SCHEMA = """doc_id long, n_tokens long, position long, stored_bytes long, checksum long,
            start long, file string"""
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_TOKENS_PER_BATCH = 1_000_000


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    *,
    docs_per_file: int = 250_000,
    level: int = 1,
) -> None:
    """Encode each text, append ``end_id``, and write the tokens in ascending ``doc_id`` order.

    Each text is one frame regardless of length; a null or empty text contains only ``end_id``.
    Every row is written: null ids sort first, and duplicate ids are adjacent in arbitrary order.
    Other columns are ignored. Empty input produces an empty manifest. The write fails if ``folder``
    already has a manifest. The folder must be accessible to both Spark and PyArrow.
    """
    spark = docs.sparkSession
    folder = FileSystemClient(spark, folder).make_folder(folder)
    max_token_id = max(
        end_id, *Tokenizer.from_str(vocabulary.definition).get_vocab().values()
    )
    id_bytes = 2 if max_token_id < 1 << 16 else 4

    def encode_docs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], ENCODING_SLICE_BYTES):
                ids, offsets = vocabulary.encode(batch["text"][rows], end_id)
                yield from zip(
                    batch["doc_id"][rows].to_pylist(), np.split(ids, offsets[1:-1])
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_file_system(folder)
        documents = encode_docs(batches)
        for file_num, first_doc in enumerate(documents):
            name = f"tokens-{TaskContext.get().partitionId():08}-{file_num:05}-{uuid4().hex}.zst"
            with fs.open_output_stream(f"{path}/{name}", None, 1 << 20) as file:
                writer = FrameWriter(file, id_bytes, level)
                for doc_id, ids in chain(
                    [first_doc], islice(documents, docs_per_file - 1)
                ):
                    writer.add(doc_id, ids)
                n_docs, n_tokens = writer.finish()
            yield pa.record_batch(
                {"file": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
            )

    distribute_package(spark)
    doc_id = col("doc_id").cast("long").alias("doc_id")
    # Salt with the source partition id, which spreads duplicate ids and is stable across retries.
    sorted_docs = (
        docs.select(
            doc_id, text_or_empty().alias("text"), spark_partition_id().alias("origin")
        )
        .repartitionByRange("doc_id", "origin")
        .sortWithinPartitions("doc_id")
    )
    files = sorted_docs.mapInArrow(
        write_partition, "file string, n_docs long, n_tokens long"
    )
    start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    files.withColumn("start", start).write.parquet(f"{folder}/manifest")


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document from the files' seek tables, without decompressing any frames.

    Each row has ``doc_id``, ``n_tokens``, the global token offset ``start`` and the frame location.
    """
    folder = FileSystemClient(spark, folder).qualified(folder)
    return _read_manifest(spark, folder).mapInArrow(
        partial(_read_index_batches, folder), _INDEX_SCHEMA
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids``, optionally filtered by ``doc_ids``.

    Only the selected documents' frames are read, and each is verified. ``ids`` holds little-endian
    unsigned 32-bit integers, regardless of the width used in the files.
    """
    folder = FileSystemClient(spark, folder).qualified(folder)
    if doc_ids is None:
        return _read_manifest(spark, folder).mapInArrow(
            lambda files: _read_document_batches(
                folder, _read_index_batches(folder, files)
            ),
            _DOCUMENTS_SCHEMA,
        )
    return (
        read_token_index(spark, folder)
        .join(doc_ids.select("doc_id"), "doc_id", "left_semi")
        .repartitionByRange(shuffle_partitions(spark), "start")
        .sortWithinPartitions("start")
        .mapInArrow(partial(_read_document_batches, folder), _DOCUMENTS_SCHEMA)
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    distribute_package(spark)
    files = spark.read.parquet(escape_glob(f"{folder}/manifest"))
    return files.repartitionByRange(shuffle_partitions(spark), "file")


def _read_index_batches(
    folder: str, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_file_system(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in files):
        with fs.open_input_file(f"{path}/{entry['file']}") as file:
            index = read_index(file)
        start = entry["start"] + lengths_to_offsets(index["n_tokens"])[:-1]
        file_names = pa.repeat(entry["file"], len(start))
        yield pa.record_batch({**index, "start": start, "file": file_names})


def _read_document_batches(
    folder: str, index: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_file_system(folder)
    for batch in index:
        chunk_ids = (
            lengths_to_offsets(batch["n_tokens"].to_numpy())[:-1] // _TOKENS_PER_BATCH
        )
        for chunk_id in np.unique(chunk_ids):
            rows = batch.filter(pa.array(chunk_ids == chunk_id))
            ids = pa.array(_decode_frames(fs, path, rows), pa.binary())
            yield rows.select(["doc_id", "start", "n_tokens"]).append_column("ids", ids)


def _decode_frames(fs: FileSystem, path: str, index: pa.RecordBatch) -> Iterator[bytes]:
    decompressor = zstandard.ZstdDecompressor()
    for name, frames in groupby(index.to_pylist(), itemgetter("file")):
        with fs.open_input_file(f"{path}/{name}") as file:
            for frame in frames:
                compressed = file.read_at(frame["stored_bytes"], frame["position"])
                yield decode_frame(
                    compressed, frame["checksum"], frame["n_tokens"], decompressor
                )


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))
