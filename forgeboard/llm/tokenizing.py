"""Encode batches of texts into token ids using a ``tokenizers`` vocabulary.

Most words in a corpus repeat, so texts are split at boundaries that no token can span, and only
segments missing from the worker's cache are tokenized. The ids match those of the unsplit text.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from forgeboard.llm.arrays import binary_array, utf8_bytes

# The lookup cost per slice grows with the cache size, so use large slices to amortize it.
ENCODING_SLICE_BYTES = 8 << 20
_REMEMBERED_PARTS = 600_000
_WORDS_PER_CALL = 200

# If splitting changes the token ids of these samples, fall back to encoding unsplit texts.
_PROBES = (
    "It's 1,024.5 km, isn't it... Yes,\n \nno.\n\n  Two   gaps ,  a.b,c \t x.'s ",
    " Über straße, ΟΔΟΣ. Ünï é ́x  y  z 漢字 かな, 🙂. end.\n",
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with each task so that executors don't need the file.

    With ``specials_as_text``, special token strings in the input are encoded as ordinary text.
    """

    definition: str = field(repr=False)
    specials_as_text: bool = False

    @classmethod
    def load(cls, name: str, folder: str | None = None, **options: bool) -> Vocabulary:
        """Load a tokenizer JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), **options)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and text offsets, appending ``end_id`` to each text if given."""
        ids, offsets = _get_encoder(self).encode(texts)
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return ids.astype("<u4", copy=False), offsets.astype(np.int64)


class _Encoder:
    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(vocabulary.definition)
        tokenizer.encode_special_tokens = vocabulary.specials_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()

        # Word boundaries are marked by a suffix on the last token or a leading space on the first.
        self._suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        token_to_id = tokenizer.get_vocab()
        self._marked = np.zeros(max(token_to_id.values()) + 1, bool)
        self._marked[list(token_to_id.values())] = [
            token.endswith(self._suffix) if self._suffix else token.startswith("Ġ")
            for token in token_to_id
        ]

        self._parts, self._ids = pa.array([], pa.string()), self._whole([])
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [*_PROBES, *(f"a {token} b{token}, c" for token in added_tokens)]
        segmented_ids, _ = self._by_parts(pa.array(probes))
        self._may_cut = np.array_equal(segmented_ids, self._whole(probes).values)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._may_cut:
            return self._by_parts(texts)
        ids = self._whole(texts.to_pylist())
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _by_parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = utf8_bytes(texts)
        split_points = _find_split_points(data, offsets)
        n_cached = len(self._parts)
        segments = binary_array(data, split_points).view(pa.string())
        dict_encoded = pa.concat_arrays([self._parts, segments]).dictionary_encode()
        indices = dict_encoded.indices[n_cached:]
        self._ids = pa.concat_arrays(
            [self._ids, self._learn(dict_encoded.dictionary[n_cached:])]
        )
        self._parts = dict_encoded.dictionary
        ids = self._ids.take(indices)
        if len(self._parts) > _REMEMBERED_PARTS:
            recent = indices.unique()[: _REMEMBERED_PARTS // 2]
            self._parts, self._ids = self._parts.take(recent), self._ids.take(recent)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_points, offsets)],
        )

    def _learn(self, segments: pa.Array) -> pa.ListArray:
        """Encode each segment. Plain words are encoded together, then split at boundary markers."""
        is_word = pc.match_substring_regex(segments, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        words = segments.filter(is_word).to_numpy(zero_copy_only=False)
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        ids = self._whole(
            ["".join(words[i : i + _WORDS_PER_CALL]) for i in batch_starts]
        ).values
        markers = np.flatnonzero(self._marked[ids.to_numpy()])
        if len(markers) != len(words):
            return self._whole(segments.to_pylist())
        offsets = (
            np.append(0, markers + 1) if self._suffix else np.append(markers, len(ids))
        )
        word_ids = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        other_ids = self._whole(segments.filter(~is_word).to_pylist())
        indices = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        return pa.concat_arrays([word_ids, other_ids]).take(indices)

    def _whole(self, texts: list[str]) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        batches = (texts[i : i + 256] for i in range(0, len(texts), 256))
        ids = [
            enc.ids
            for batch in batches
            for enc in encode(batch, add_special_tokens=False)
        ]
        return pa.array(ids, pa.list_(pa.uint32()))


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _Encoder:
    return _Encoder(vocabulary)


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of segment boundaries.

    A segment starts at the beginning of a text, at a space before a visible character, or at a
    period or comma after an ASCII letter.
    """
    is_split = np.zeros(len(data) + 1, bool)
    curr_byte, next_byte = data[:-1], data[1:]
    # In UTF-8, non-ASCII whitespace has a lead byte of C2 or E1 to E3.
    visible = (
        (next_byte > 0x20)
        & (next_byte != 0xC2)
        & ((next_byte < 0xE1) | (next_byte > 0xE3))
    )
    is_split[: len(curr_byte)] = (curr_byte == ord(" ")) & visible
    lower = curr_byte | 0x20
    after_letter = (lower >= ord("a")) & (lower <= ord("z"))
    is_split[1 : len(data)] |= after_letter & (
        (next_byte == ord(".")) | (next_byte == ord(","))
    )
    # Don't split at the last byte of a text, as its lookahead byte belongs to the next text.
    is_split[offsets - 1] = False
    is_split[offsets] = True
    return np.flatnonzero(is_split)
