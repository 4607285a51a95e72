"""Named queries that run the corpus operators on a directory of tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from forgeboard.llm import recipe
from forgeboard.llm.corpus import read_table
from forgeboard.llm.html_extraction import extract_main_text
from forgeboard.llm.near_duplicates import near_duplicate_groups
from forgeboard.llm.quality_classifier import classify
from forgeboard.llm.quality_rules import with_rule_predictions
from forgeboard.llm.text_signals import text_signals
from forgeboard.llm.token_counts import length_histogram
from forgeboard.llm.token_files import read_token_files, write_token_files
from forgeboard.llm.tokenizing import Vocabulary
from forgeboard.runtime.scratch import create_scratch_dir, stash


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding menus, ads and comments."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the weighted quality rules."""
    docs = read_table(spark, data_dir, "documents")
    return with_rule_predictions(
        stash(docs.select("doc_id", text_signals().alias("signals")))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether it is in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = recipe.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    held_out = recipe.is_held_out().alias("held_out")
    return classify(docs, model).select("doc_id", held_out, "score", "predicted")


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a token length histogram, with quantiles and tokens retained at each context limit."""
    docs = read_table(spark, data_dir, "documents")
    return length_histogram(docs, Vocabulary.load(recipe.STORAGE_VOCABULARY))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in the training mix, along with its source's target."""
    return recipe.build_training_mix(read_table(spark, data_dir, "documents")).report()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return recipe.build_packing_plan(read_table(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files in a new scratch directory and summarize their contents."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = create_scratch_dir(spark, "tokens")
    vocabulary = Vocabulary.load(recipe.STORAGE_VOCABULARY)
    write_token_files(docs, output_dir, vocabulary, recipe.STORAGE_END_ID)
    tokens = read_token_files(spark, output_dir)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))
