"""Synthetic documents and pure Python reference implementations for the corpus operator tests."""

from __future__ import annotations

import random
import re
import struct
from functools import cache
from itertools import combinations

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from forgeboard.llm.tokenizing import Vocabulary
from forgeboard.operators.frames import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic texts that each cover one edge case.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "  Two\twords \n",
    "no break or\x1fseparator \x00 null",
    "ÄÖÜ İstanbul ΟΔΟΣ 漢字 🙂🙂 é ́x",
    "a b c a b c\na b c a b c\n\n \n \na b c a b c\r\n",
    "It's 3.14,,, isn't it?  <|endoftext|> #*$%&|<> end. ",
]


def generate_prose(n_words: int, seed: int | str) -> str:
    """Generate synthetic sentences that differ for each seed."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "sta",
        "tu",
        "ve",
        "don",
        "pi",
        "or",
        "el",
        "an",
    ]
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in random_words)


def apply_random_edits(text: str, n_edits: int, seed: int | str) -> str:
    rng = random.Random(seed)
    edited_words = text.split(" ")
    for index in rng.sample(range(len(edited_words)), n_edits):
        edited_words[index] = rng.choice(["the", "of", f"new{rng.randrange(1000)}"])
    return " ".join(edited_words)


def documents(
    spark: SparkSession, texts: list, ids: list = (), sources: list = ()
) -> DataFrame:
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, None, source, None if text is None else len(text))
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    return create_local_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns that collide with operator-internal names, plus one that needs quoting."""
    return df.withColumns(
        {name: lit("extra") for name in [*column_names.split(), "odd.name"]}
    )


def query_documents(query: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return conn.sql(query).fetchall()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_str(Vocabulary.load(name).definition)


def token_ids(vocabulary_name: str, text: str | None) -> list[int]:
    return _tokenizer(vocabulary_name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def shingle_set(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    normalized_words = words(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(normalized_words) - width + 1, bool(normalized_words)))
    return {tuple(normalized_words[start : start + width]) for start in starts}


def brute_force_duplicate_groups(
    texts: dict[int, str | None], min_jaccard_pct: int = 75
) -> list[tuple]:
    shingles = {doc_id: shingle_set(text) for doc_id, text in sorted(texts.items())}
    parent = {doc_id: doc_id for doc_id in shingles}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for left_id, right_id in combinations(shingles, 2):
        a, b = shingles[left_id], shingles[right_id]
        if a and 100 * len(a & b) >= min_jaccard_pct * len(a | b):
            min_root, max_root = sorted([find_root(left_id), find_root(right_id)])
            parent[max_root] = min_root
    return [
        (doc_id, len(shingles[doc_id]), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id in shingles
    ]
