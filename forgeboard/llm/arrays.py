"""Array helpers for vectorised UDFs, which process slices of a text column, not single rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from forgeboard.llm.corpus import text_or_empty
from forgeboard.runtime.session import distribute_package

# A task's intermediate arrays use about 20x the memory of the text slice being processed.
SLICE_BYTES = 2 << 20


class EncodedWords(NamedTuple):
    """Flattened, dictionary-encoded words of a batch of texts; ``codes`` index ``spellings``."""

    codes: np.ndarray
    bounds: np.ndarray
    spellings: pa.Array


def map_text_column(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column in an Arrow UDF, passing nulls as empty strings."""
    distribute_package(SparkSession.active())

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in slice_by_bytes(texts, slice_bytes)]
        )

    return arrow_udf(map_batch, result_type)(text_or_empty(column))


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices totalling at most ``max_bytes``; an oversized text gets its own slice."""
    offsets, start = utf8_bytes(texts)[1], 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        # Otherwise Arrow retains the slice's memory in every worker, even after the task ends.
        pa.default_memory_pool().release_unused()
        start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes and the offsets that delimit each text."""
    _, offsets_buffer, data_buffer = texts.buffers()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets_buffer, dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``values``, split at the given element offsets."""
    byte_offsets = (
        pa.array(offsets.astype(np.int64) * values.itemsize)
        .cast(pa.int32())
        .buffers()[1]
    )
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> EncodedWords:
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    non_empty = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
    offsets = lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()]
    return EncodedWords(codes[non_empty].astype(np.intp), offsets, encoded.dictionary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])
