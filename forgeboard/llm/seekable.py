"""Token file layout, following the published Zstandard seekable format.

    one compressed frame per document     token ids, little-endian, 2 or 4 bytes each
    catalog (skippable frame)             id and token count per document, then a checksum
    seek table (skippable frame)          compressed size, decompressed size and checksum per
                                          frame, then the footer

Any Zstandard tool can decompress a file to the raw token ids. Frames are independent.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from forgeboard.llm.arrays import lengths_to_offsets

# Seekable format magic numbers and checksum flag. The catalog can use any other skippable magic.
_CATALOG_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY = np.dtype(
    [("stored_bytes", "<u4"), ("plain_bytes", "<u4"), ("checksum", "<u4")]
)
_CATALOG_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


class DamagedFile(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


class FrameWriter:
    """Writes documents to an open file; ``finish`` appends the catalog and seek table."""

    def __init__(self, file: pa.NativeFile, bytes_per_token: int, level: int):
        self._file = file
        self._id_type = np.dtype(f"<u{bytes_per_token}")
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._frames: list[tuple[int, int, int]] = []
        self._catalog: list[tuple[int, bool, int]] = []

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        uncompressed = token_ids.astype(self._id_type).tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self._catalog.append((doc_id or 0, doc_id is not None, len(token_ids)))

    def finish(self) -> tuple[int, int]:
        """Write the catalog and seek table, and return the document and token counts."""
        catalog = np.array(self._catalog, _CATALOG_ENTRY)
        catalog_bytes = catalog.tobytes()
        self._write_frame(
            _build_skippable_frame(
                _CATALOG_MAGIC, catalog_bytes + xxhash.xxh64_digest(catalog_bytes)
            ),
            b"",
        )
        footer = _FOOTER.pack(len(self._frames), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        entries = np.array(self._frames, _SEEK_ENTRY).tobytes()
        self._file.write(_build_skippable_frame(_SEEK_TABLE_MAGIC, entries + footer))
        return len(catalog), int(catalog["n_tokens"].sum(dtype=np.int64))

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._file.write(frame)
        self._frames.append((len(frame), len(uncompressed), _checksum(uncompressed)))


def read_index(file: pa.NativeFile) -> dict[str, pa.Array | np.ndarray]:
    """Return each document's id, token count and frame metadata, reading only the file's tail."""
    n_frames, _, magic = _FOOTER.unpack(_read_before(file, file.size(), _FOOTER.size))
    if magic != _FOOTER_MAGIC or n_frames == 0:
        raise DamagedFile("the file does not end in a seek table")
    seek_table = _read_before(
        file, file.size() - _FOOTER.size, n_frames * _SEEK_ENTRY.itemsize
    )
    frames = np.frombuffer(seek_table, _SEEK_ENTRY)
    offsets = lengths_to_offsets(frames["stored_bytes"])
    catalog_frame = _read_before(
        file, int(offsets[-1]), int(frames["stored_bytes"][-1])
    )
    catalog_bytes = catalog_frame[_SKIPPABLE_HEADER.size : -8]
    digest = catalog_frame[-8:]
    if xxhash.xxh64_digest(catalog_bytes) != digest:
        raise DamagedFile("the catalog fails its checksum")
    catalog = np.frombuffer(catalog_bytes, _CATALOG_ENTRY)
    return {
        "doc_id": pa.array(catalog["doc_id"].copy(), mask=~catalog["has_id"]),
        "n_tokens": catalog["n_tokens"].astype(np.int64),
        "position": offsets[:-2],
        "stored_bytes": frames["stored_bytes"][:-1].astype(np.int64),
        "checksum": frames["checksum"][:-1].astype(np.int64),
    }


def decode_frame(
    frame: bytes, checksum: int, n_tokens: int, decompressor: zstandard.ZstdDecompressor
) -> bytes:
    """Decompress a frame, verify its checksum and return its token ids as little-endian uint32."""
    try:
        uncompressed = decompressor.decompress(frame)
    except zstandard.ZstdError as error:
        raise DamagedFile("a frame can't be decompressed") from error
    if _checksum(uncompressed) != checksum:
        raise DamagedFile("a frame fails its checksum")
    if len(uncompressed) == 4 * n_tokens:
        return uncompressed
    return np.frombuffer(uncompressed, "<u2").astype("<u4").tobytes()


def _read_before(file: pa.NativeFile, end: int, n_bytes: int) -> bytes:
    if not n_bytes <= end <= file.size():
        raise DamagedFile("the file is shorter than its seek table says")
    return file.read_at(n_bytes, end - n_bytes)


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
