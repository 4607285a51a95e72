"""Five-stage pipeline from raw documents to packed training sequences.

Each stage reads the previous stage's output and is materialized as Parquet in the shared
directory. All but the last return the ``documents`` columns and pass extra columns through.
Empty input produces empty output at every stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from forgeboard.llm import recipe
from forgeboard.llm.corpus import read_table
from forgeboard.llm.near_duplicates import drop_near_duplicates
from forgeboard.llm.packing import assemble_sequences
from forgeboard.llm.quality_classifier import MIN_SCORE, quality_score
from forgeboard.llm.quality_rules import filter_passing_docs
from forgeboard.runtime.scratch import stash
from forgeboard.runtime.session import create_session


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the weighted quality rules. Drops null, empty and short texts, but not duplicates."""
    return filter_passing_docs(docs)


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep rows with a quality score of at least ``MIN_SCORE``.

    Null text is scored as empty, and duplicates get the same score. The model is trained on the
    labelled documents in ``sf_dir``, since rule filtering leaves few negative examples in ``docs``.
    """
    train_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return docs.where(
        quality_score(recipe.train_quality_model(train_docs, labels)) >= MIN_SCORE
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id.

    Texts without words never match and are kept. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the training mix.

    Drops rows with no words or a null id, deduplicates by id, and treats null as its own source.
    """
    return recipe.build_training_mix(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of every row, including duplicates. Null text yields only the EOS id."""
    return recipe.build_packed_tokens(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("near_duplicates", deduplicate),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return packed chunks with token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument(
        "output", help="new folder for the training sequences, one per row"
    )
    args = parser.parse_args()
    assemble_sequences(run(create_session(), args.data)).write.parquet(args.output)
