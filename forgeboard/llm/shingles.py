"""Word shingle sets and their sketches, used for near-duplicate detection.

ASCII letters are lowercased. A text's set contains its distinct n-grams of ``width`` words. A
shorter text yields a single shingle of all its words, and a text with no words yields an empty set.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from forgeboard.llm.arrays import (
    lengths_to_offsets,
    map_text_column,
    offsets_to_segment_ids,
    split_words,
)

# Each signature band packs four 16-bit MinHash values into one long.
DIGITS_PER_BAND = 4
PARITY_LONGS = 8

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sketch(width: int, n_bands: int) -> Column:
    """Return a struct of set ``size``, 128-bit ``digest``, MinHash ``signature`` and ``parity``."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        hashes, offsets = hash_shingle_sets(texts, width)
        digests = map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1]))
        fields = {
            "size": np.diff(offsets),
            "digest": pa.array(digests, pa.binary()),
            "signature": _rows_as_lists(_minhash_signatures(hashes, offsets, n_bands)),
            "parity": _rows_as_lists(_parity_bitmaps(hashes, offsets)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = "size long, digest binary, signature array<long>, parity array<long>"
    return map_text_column(compute_sketches, f"struct<{schema}>")


def shingle_hashes(width: int) -> Column:
    def compute_hashes(texts: pa.Array) -> pa.Array:
        hashes, offsets = hash_shingle_sets(texts, width)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))

    return map_text_column(compute_hashes, "array<long>")


def may_be_similar(threshold_pct: int) -> str:
    """Return a SQL prefilter on the ``size`` and ``parity`` of structs ``a`` and ``b``.

    Similar sets always pass. Each shingle flips one bit of its set's parity bitmap, so the Hamming
    distance between bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    distance = " + ".join(
        f"bit_count(a.parity[{i}] ^ b.parity[{i}])" for i in range(PARITY_LONGS)
    )
    return f"{100 + threshold_pct} * ({distance}) <= {100 - threshold_pct} * (a.size + b.size)"


def are_similar(
    left_col: str, right_col: str, width: int, threshold_pct: int
) -> Column:
    """Check whether the exact Jaccard similarity of unhashed shingles meets ``threshold_pct``."""

    def compare_batch(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        @lru_cache(maxsize=4)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            return set(zip(*(words[start:] for start in range(min(width, len(words))))))

        def is_similar(left: pa.Scalar, right: pa.Scalar) -> bool:
            a = get_shingles(left.as_py())
            b = get_shingles(right.as_py())
            overlap = len(a & b)
            return overlap > 0 and 100 * overlap >= threshold_pct * (
                len(a) + len(b) - overlap
            )

        return pa.array(map(is_similar, left_texts, right_texts), pa.bool_())

    return arrow_udf(compare_batch, "boolean")(
        col(left_col).cast("binary"), col(right_col).cast("binary")
    )


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes and the per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    vocab = words.spellings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )

    # Zero padding keeps windows from spanning texts and fills out a short text's only shingle.
    n_words = np.diff(words.bounds)
    padded = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
    padded[
        np.arange(len(words.codes)) + width * offsets_to_segment_ids(words.bounds)
    ] = vocab_hashes[words.codes]
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for i in range(width):
        window_hashes += padded[i : i + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(29)

    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    offsets = lengths_to_offsets(counts)
    shifts = words.bounds[:-1] + width * np.arange(len(texts)) - offsets[:-1]
    hashes = window_hashes[np.arange(offsets[-1]) + np.repeat(shifts, counts)]
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def _minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_bands: int
) -> np.ndarray:
    """Compute each set's MinHash signature, hashing each 32-bit permutation's minimum to 16 bits."""
    non_empty = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(offsets) - 1, n_bands * DIGITS_PER_BAND), np.uint16)
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    starts = offsets[non_empty]
    permuted = np.empty_like(values)
    for i in range(signatures.shape[1] if len(non_empty) else 0):
        np.multiply(values, np.uint32(xxhash.xxh32_intdigest(b"", i) | 1), out=permuted)
        minima = np.minimum.reduceat(permuted, starts).astype(np.uint64)
        signatures[non_empty, i] = minima * _HASH_MULTIPLIER >> np.uint64(48)
    return signatures.view(np.int64)


def _parity_bitmaps(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    bitmaps = np.zeros((len(offsets) - 1) * PARITY_LONGS, np.int64)
    bits = offsets_to_segment_ids(offsets) * 64 * PARITY_LONGS + hashes.view(
        np.int64
    ) % (64 * PARITY_LONGS)
    np.bitwise_xor.at(bitmaps, bits >> 6, 1 << (bits & 63))
    return bitmaps.reshape(-1, PARITY_LONGS)


def _rows_as_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
