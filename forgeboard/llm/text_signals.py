"""Text quality signals: counts and ratios computed over full texts in one vectorised pass."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from forgeboard.llm.arrays import (
    EncodedWords,
    map_text_column,
    offsets_to_segment_ids,
    segment_sums,
    split_words,
    utf8_bytes,
)

SYMBOLS = "#*$%&|<>"

COUNTS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": f"characters out of {SYMBOLS}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur more than once in the text",
}
SIGNALS = {
    "log_words": "the natural logarithm of one more than the words",
    "word_length": "code points per word",
    "symbols_per_word": "symbols per word",
    "exclamations_per_word": "exclamation marks per word",
    "punctuation_share": "of the characters in words, ASCII punctuation",
    "digit_share": "of the characters in words, digits",
    "letterless_share": "of the words, those without a letter",
    "irregular_share": "of the words, those that aren't letters with ordinary punctuation",
    "capitals_share": "of the words, those in capitals",
    "short_share": "of the words, those of up to three characters",
    "sentence_end_share": "of the words, those that end in a full stop",
    "top_word_share": "of the words, the commonest one",
    "repeat_share": "of the words, those in repeated windows",
    "dup_line_share": "of the lines with a word, those that repeat an earlier one",
    "monotony": "the square root of the words, per distinct word",
}

_ORDINARY_WORD_PATTERN = r"^[\pP]?[\pL\pM]+([-'’][\pL\pM]+)*[)\"”’]?[.,;:!?]?[)\"”’]?$"


def text_signals(column: str = "text") -> Column:
    """Return a struct of all ``COUNTS`` and ``SIGNALS``; each is 0 for null or blank text."""
    fields = [f"{name} long" for name in COUNTS] + [
        f"{name} double" for name in SIGNALS
    ]

    def compute_signals(texts: pa.Array) -> pa.Array:
        signals = measure(texts)
        names = [*COUNTS, *SIGNALS]
        return pa.StructArray.from_arrays([signals[name] for name in names], names)

    return map_text_column(compute_signals, f"struct<{', '.join(fields)}>", column)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all ``COUNTS`` and ``SIGNALS`` for the texts, evaluating each distinct word once."""
    words = split_words(texts)
    vocab = words.spellings
    n_words = np.diff(words.bounds)
    vocab_bytes, vocab_offsets = utf8_bytes(vocab)

    def sum_per_text(vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        return segment_sums(np.asarray(vocab_values)[words.codes], words.bounds)

    def count_chars(charset: str) -> np.ndarray:
        in_charset = np.isin(np.arange(256), list(charset.encode()))
        return sum_per_text(segment_sums(in_charset[vocab_bytes], vocab_offsets))

    def per_word(count: np.ndarray) -> np.ndarray:
        return count / np.maximum(n_words, 1)

    lengths = pc.utf8_length(vocab).to_numpy()
    word_chars = sum_per_text(lengths)
    n_symbols = count_chars(SYMBOLS)
    n_lines, n_dup_lines = _line_counts(texts)
    n_distinct, n_top_word = _word_frequencies(words)
    n_repeat_words = _count_repeated_ngram_words(words)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "log_words": np.log1p(n_words),
        "word_length": per_word(word_chars),
        "symbols_per_word": per_word(n_symbols),
        "exclamations_per_word": per_word(count_chars("!")),
        "punctuation_share": count_chars(string.punctuation)
        / np.maximum(word_chars, 1),
        "digit_share": count_chars(string.digits) / np.maximum(word_chars, 1),
        "letterless_share": per_word(sum_per_text(~_is_alpha_or_match(vocab, r"\pL"))),
        "irregular_share": per_word(
            sum_per_text(~_is_alpha_or_match(vocab, _ORDINARY_WORD_PATTERN))
        ),
        "capitals_share": per_word(sum_per_text(pc.utf8_is_upper(vocab))),
        "short_share": per_word(sum_per_text(lengths <= 3)),
        "sentence_end_share": per_word(sum_per_text(pc.ends_with(vocab, "."))),
        "top_word_share": per_word(n_top_word),
        "repeat_share": per_word(n_repeat_words),
        "dup_line_share": n_dup_lines / np.maximum(n_lines, 1),
        "monotony": np.sqrt(n_words) / np.maximum(n_distinct, 1),
    }


def _is_alpha_or_match(vocab: pa.Array, pattern: str) -> np.ndarray:
    """Flag words that are alphabetic or match the pattern; alphabetic ones skip the slower regex."""
    matches = np.array(pc.utf8_is_alpha(vocab))
    matches[~matches] = np.asarray(
        pc.match_substring_regex(vocab.filter(~matches), pattern)
    )
    return matches


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    text_ids = offsets_to_segment_ids(lines.offsets.to_numpy())[non_blank]
    line_codes = lines.values.dictionary_encode().indices.to_numpy()[non_blank]
    is_duplicate = (
        pd.Series(text_ids * len(non_blank) + line_codes).duplicated().to_numpy()
    )
    return np.bincount(text_ids, minlength=len(texts)), np.bincount(
        text_ids[is_duplicate], minlength=len(texts)
    )


def _word_frequencies(words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word count and the count of its most frequent word."""
    n_texts = len(words.bounds) - 1
    base = max(len(words.spellings), 1)
    keys, counts = np.unique(
        offsets_to_segment_ids(words.bounds) * base + words.codes, return_counts=True
    )
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, keys // base, counts)
    return np.bincount(keys // base, minlength=n_texts), max_counts


def _count_repeated_ngram_words(words: EncodedWords, width: int = 3) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram.

    Each n-gram is encoded as a collision-free integer key built from its text id and word codes.
    """
    text_ids = offsets_to_segment_ids(words.bounds)
    base = len(words.spellings)
    starts = np.flatnonzero(text_ids[: 1 - width] == text_ids[width - 1 :])
    ngram_keys = text_ids[starts]
    for i in range(width):
        if (int(ngram_keys.max(initial=0)) + 1) * base >= 1 << 63:
            ngram_keys = pd.factorize(ngram_keys)[0]
        ngram_keys = ngram_keys * base + words.codes[starts + i]
    repeated_starts = starts[pd.Series(ngram_keys).duplicated(keep=False).to_numpy()]
    is_covered = np.zeros(len(text_ids), bool)
    is_covered[repeated_starts[:, None] + np.arange(width)] = True
    return segment_sums(is_covered, words.bounds)
