"""Extract main text from HTML using shallow features (Kohlschütter, Fankhauser and Nejdl, 2010).

Each page is parsed into a flat list of text blocks. A decision tree classifies each block using its
markup context and the word count and link density of the block and its two neighbours. Only parsing
runs in Python; features, prediction and text assembly are Spark expressions and need no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    get,
    inline,
    length,
    lit,
    struct,
    transform,
    xxhash64,
)

from forgeboard.llm.arrays import map_text_column
from forgeboard.llm.decision_tree import Tree, predict_tree, fit_tree
from forgeboard.llm.html_blocks import BLOCK_TYPE, Block, extract_blocks
from forgeboard.llm.html_examples import EXAMPLE_PAGES, MAIN_WORD
from forgeboard.operators.frames import create_local_df

MAX_TRAINING_BLOCKS = 10_000

_BLOCK_FEATURES = Block._fields[1:]
_NEIGHBOUR_FEATURES = {
    "previous_words": (-1, "n_words"),
    "previous_link_density": (-1, "link_density"),
    "next_words": (1, "n_words"),
    "next_link_density": (1, "link_density"),
}
FEATURES = (*_BLOCK_FEATURES, *_NEIGHBOUR_FEATURES)


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Add the main ``text`` of each row's full ``html`` and its length ``n_chars`` in code points.

    Retained blocks are separated by a blank line. Null or empty HTML, or a page with no main text,
    yields an empty string. Malformed HTML is parsed on a best-effort basis. Rows are processed
    independently, including duplicates. Existing ``text`` and ``n_chars`` columns are overwritten;
    all others pass through unchanged. The default ``tree`` is trained on the bundled examples.
    """
    if tree is None:
        tree = train_block_classifier(example_blocks(pages.sparkSession))

    def join_main_blocks(blocks: Column) -> Column:
        main_blocks = F.filter(
            blocks,
            lambda block, index: predict_tree(
                tree, _block_features(blocks, block, index)
            ),
        )
        return array_join(main_blocks["text"], "\n\n")

    # Bind the parsed page through a one-element array, since a Spark lambda can't call a Python UDF.
    extracted = pages.withColumn(
        "text", transform(array(_parse_blocks()), join_main_blocks)[0]
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def build_block_table(pages: DataFrame) -> DataFrame:
    """Return one row per block for labelling: ``page_id``, ``place``, ``text`` and ``FEATURES``."""
    blocks = col("blocks")

    def build_block_struct(block: Column, index: Column) -> Column:
        features = [
            value.alias(name)
            for name, value in _block_features(blocks, block, index).items()
        ]
        return struct(index.alias("place"), block["text"].alias("text"), *features)

    parsed = pages.select("page_id", _parse_blocks().alias("blocks"))
    return parsed.select("page_id", inline(transform(blocks, build_block_struct)))


def example_blocks(spark: SparkSession) -> DataFrame:
    """Return the block table for the bundled example pages, with an ``is_main`` label."""
    pages = create_local_df(
        spark, "page_id string, html string", list(EXAMPLE_PAGES.items())
    )
    blocks = build_block_table(pages.coalesce(1))
    return blocks.withColumn("is_main", col("text").startswith(MAIN_WORD))


def train_block_classifier(
    blocks: DataFrame, max_blocks: int = MAX_TRAINING_BLOCKS
) -> Tree:
    """Fit a tree on up to ``max_blocks`` rows of ``build_block_table`` with non-null ``is_main``."""
    labelled = blocks.where("is_main IS NOT NULL")
    sample = labelled.orderBy(xxhash64("page_id", "place")).limit(max_blocks)
    rows = sample.select(*FEATURES, "is_main").collect()
    *columns, labels = np.array(rows, float).reshape(-1, len(FEATURES) + 1).T
    return fit_tree(dict(zip(FEATURES, columns)), labels)


def _parse_blocks() -> Column:
    field_types = [
        pa.string(),
        pa.int64(),
        pa.float64(),
        pa.bool_(),
        pa.bool_(),
        pa.bool_(),
    ]
    block_list_type = pa.list_(pa.struct(list(zip(Block._fields, field_types))))

    def parse(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_blocks(html) for html in pages.to_pylist()], block_list_type
        )

    return map_text_column(parse, f"array<{BLOCK_TYPE}>", "html")


def _block_features(blocks: Column, block: Column, index: Column) -> dict[str, Column]:
    """Build a block's feature columns. Neighbour features default to 0 at the page boundaries."""
    features = {name: block[name] for name in _BLOCK_FEATURES}
    for name, (offset, field) in _NEIGHBOUR_FEATURES.items():
        features[name] = coalesce(get(blocks, index + offset)[field], lit(0))
    return {name: value.cast("double") for name, value in features.items()}
